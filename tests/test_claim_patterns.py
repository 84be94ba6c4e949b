"""Copied claims, episodes, unusual amounts and closeness to fraud, against SQL and a matrix solution."""

from __future__ import annotations

import re

import numpy as np
import pytest

from claimscope.plans import claim_groups, copied_claims
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_copied_claims_equal_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(copied_claims.copied_claims(spark, folder), folder, copied_claims.COPIED_CLAIMS_SQL)


def test_similar_sets_share_three_quarters(spark):
    sets = [("P", list("abcd")), ("P", list("abce")), ("P", list("abcde")), ("P", list("abc")), ("Q", list("abcd"))]
    found = copied_claims.similar_sets(spark.createDataFrame(sets, "Provider string, codes array<string>")).collect()
    got = {("".join(r["codes_1"]), "".join(r["codes_2"]), r["similarity"]) for r in found}
    assert len(found) == 4
    assert got == {("abc", "abcd", 0.75), ("abc", "abce", 0.75), ("abcd", "abcde", 0.8), ("abcde", "abce", 0.8)}


def test_no_code_takes_the_whole_set_along(spark):
    sets = spark.createDataFrame([("P", list("abcd"))], "Provider string, codes array<string>")
    plan = copied_claims.similar_sets(sets)._jdf.queryExecution().optimizedPlan().toString()
    cells = re.findall(r"Generate explode\(codes#\d+\)(, \[\d+\])?", plan)
    assert cells and all(cells)  # each names the list as a column that ends there


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_episodes_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(claim_groups.treatment_episodes(spark, folder), folder, claim_groups.TREATMENT_EPISODES_SQL)


def test_gaps_overlaps_and_missing_dates(spark):
    rows = [
        ("B", "P1", "2009-03-01", "2009-03-01", 1, 10.0),
        ("B", "P2", "2009-03-31", "2009-03-02", 0, 5.0),  # 30 days later; its end counts as its start
        ("B", "P1", "2009-05-01", None, 0, 1.0),  # 31 days later
        ("B", "P1", "2009-02-30", "2009-03-02", 0, 2.0),
        ("C", "P1", "2009-01-01", "2009-12-31", 1, 1.0),
        ("C", "P1", "2009-02-01", "2009-02-02", 0, 1.0),
        ("C", "P3", "2009-11-01", "2009-11-02", 0, 1.0),  # within the long stay
    ]
    schema = "BeneID string, Provider string, ClaimStartDt string, ClaimEndDt string, Admitted int, InscClaimAmtReimbursed double"
    found = claim_groups.episodes(spark.createDataFrame(rows, schema)).collect()
    got = sorted((r["BeneID"], str(r["first_day"]), str(r["last_day"]), *tuple(r)[3:]) for r in found)
    assert got == [
        ("B", "2009-03-01", "2009-03-31", 2, 1, 2, 15.0),
        ("B", "2009-05-01", "2009-05-01", 1, 0, 1, 1.0),
        ("B", "None", "None", 1, 0, 1, 2.0),
        ("C", "2009-01-01", "2009-12-31", 3, 1, 2, 3.0),
    ]


def test_more_claims_take_more_tasks_not_larger_ones(spark, small_folder):
    claims = claim_groups._stacked(spark, small_folder)
    found = claim_groups.episodes(claims, at_once=100)
    assert found.rdd.getNumPartitions() == claims.count() // 100 + 1
    assert_same_rows(found, small_folder, claim_groups.TREATMENT_EPISODES_SQL)


def test_amounts_above_the_limit(spark, small_folder):
    found = claim_groups.unusual_claim_amounts(spark, small_folder).toPandas()
    claims = duckdb_rows(
        small_folder,
        "SELECT 1 AS k, ClmDiagnosisCode_1 AS c, InscClaimAmtReimbursed AS a FROM inpatient_claims"
        " UNION ALL SELECT 0, ClmDiagnosisCode_1, InscClaimAmtReimbursed FROM outpatient_claims",
    )
    limits = found.groupby(["Admitted", "ClmDiagnosisCode_1"]).limit_amount.agg(["nunique", "first", "size"])
    assert (limits["nunique"] == 1).all()
    for (kind, code), group in claims.dropna().groupby(["k", "c"]):
        if (kind, code) in limits.index:
            limit = limits.loc[(kind, code)]
            assert (group.a > limit["first"]).sum() == limit["size"]
            assert (group.a <= limit["first"]).mean() >= 0.989 and (group.a < limit["first"]).mean() <= 0.991
        else:
            assert (group.a < group.a.max()).mean() <= 0.991 or len(group) < 90

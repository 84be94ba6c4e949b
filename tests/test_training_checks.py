"""Leak-free code features, stretches of steady billing and drift, against SQL and brute force."""

from __future__ import annotations

import datetime
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators.matrix import FEATURE_COLUMNS
from claimscope.plans import billing_series, feature_drift, leak_free_codes
from claimscope.sources.store import RunFolder
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_shares_at_other_providers_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(leak_free_codes.leak_free_code_features(spark, folder), folder, leak_free_codes.LEAK_FREE_CODE_FEATURES_SQL)


def test_own_label_changes_nothing_on_own_claims(spark):
    codes = leak_free_codes._CODE_COLUMNS
    rows = [("c1", "A", "x"), ("c2", "A", "only A"), ("c3", "B", "x"), ("c4", "C", "x"), ("c5", "D", "x"), ("c6", "D", "only A"), ("c7", "A", None)]
    claims = spark.createDataFrame(rows, "ClaimID string, Provider string, code string")
    claims = claims.select("ClaimID", "Provider", F.col("code").alias(codes[0]), *[F.lit(None).cast("string").alias(c) for c in codes[1:]])

    def shares(label_of_a: str) -> dict:
        labels = spark.createDataFrame([("A", label_of_a), ("B", "Yes"), ("C", "No")], "Provider string, PotentialFraud string")
        found = leak_free_codes.encode_by_others(claims, labels, RunFolder(spark))
        return {r["ClaimID"]: r[f"{codes[0]}_class_1"] for r in found.collect()}

    yes, no = shares("Yes"), shares("No")
    assert yes == {"c1": 0.5, "c2": 0.5, "c7": 0.5, "c3": 0.5, "c4": 1.0, "c5": pytest.approx(2 / 3), "c6": 1.0}
    assert no == {"c1": 0.5, "c2": 0.5, "c7": 0.5, "c3": 0.0, "c4": 0.5, "c5": pytest.approx(1 / 3), "c6": 0.0}


def _best_cuts(series: list[int], least: int, cost: float) -> list[int]:
    ways = []
    for k in range(len(series) // least):
        for cuts in itertools.combinations(range(1, len(series)), k):
            ends = [*cuts, len(series)]
            spans = list(zip([0, *cuts], ends))
            if all(b - a >= least for a, b in spans):
                counts = [(sum(series[a:b]), b - a) for a, b in spans]
                value = sum(n * math.log(n / d) - cost if n else -cost for n, d in counts)
                ways.append((-round(value, 7), k, [0, *cuts]))
    return min(ways)[2]


def test_code_cells_carry_numbers_not_names(spark):
    rows = spark.range(1).select(F.col("id").alias("row_id"), *[F.lit("x").alias(c) for c in ("ClaimID", "Provider", *leak_free_codes._CODE_COLUMNS)])
    types = dict(leak_free_codes._cells(rows).dtypes)
    assert (types["kind"], types["place"]) == ("int", "int")


def test_cuts_equal_brute_force():
    rng = np.random.default_rng(5)
    series = rng.poisson(rng.choice([0.2, 1, 6], size=(150, 4)).repeat(3, axis=1))
    series[:3] = [[0] * 12, [4] * 12, [0] * 5 + [9, 9] + [0] * 5]
    for least, cost in ((3, 1.0), (2, 0.3), (5, 2.0)):
        assert billing_series.cut_series(series, least, cost) == [_best_cuts(row, least, cost) for row in series.tolist()]


def test_a_jump_is_found_and_steady_billing_is_not_cut(spark):
    day = lambda n: str(billing_series.FIRST_DAY + datetime.timedelta(days=n))
    rows = [("steady", day(n)) for n in range(426)]
    rows += [("jumps", day(n)) for n in range(426) for _ in range(1 if n < 200 else 4)]
    rows += [("dateless", "2009-02-30"), ("dateless", None), ("early", "2008-10-31")]
    found = billing_series.steady_stretches(spark.createDataFrame(rows, "Provider string, ClaimStartDt string"))
    got = sorted((r["Provider"], str(r["first_day"]), str(r["last_day"]), r["n_claims"], r["claims_per_day"]) for r in found.collect())
    assert got == [
        ("dateless", day(0), day(425), 0, 0.0),
        ("early", day(0), day(425), 0, 0.0),
        ("jumps", day(0), day(199), 200, 1.0),
        ("jumps", day(200), day(425), 904, 4.0),
        ("steady", day(0), day(425), 426, 1.0),
    ]


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_stretches_cover_every_provider_and_claim(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = billing_series.billing_jumps(spark, folder).toPandas()
    claims = duckdb_rows(
        folder,
        "SELECT Provider, count(*) FILTER (WHERE regexp_full_match(d, '\\d{4}-\\d{2}-\\d{2}')"
        " AND try_cast(d AS DATE) BETWEEN '2008-11-01' AND '2009-12-31') AS n FROM (SELECT Provider, ClaimStartDt AS d"
        " FROM inpatient_claims UNION ALL SELECT Provider, ClaimStartDt FROM outpatient_claims) GROUP BY Provider",
    )
    assert found.groupby("Provider").n_claims.sum().to_dict() == dict(zip(claims.Provider, claims.n))
    days = [(b - a).days + 1 for a, b in zip(found.first_day, found.last_day)]
    assert min(days) >= 30 and (found.assign(days=days).groupby("Provider").days.sum() == 426).all()


def test_drift_equals_exact_distributions(spark):
    rng = np.random.default_rng(7)
    names = [f"f{i}" for i in range(11)]
    earlier, new = rng.normal(size=(3000, 11)), rng.normal(size=(1000, 11))
    new += np.arange(11) / 5
    earlier[:, 3], new[:, 3] = rng.integers(0, 3, 3000), rng.integers(1, 4, 1000)
    earlier[:, 4], new[:, 4] = 0, 1
    earlier[:, 5], new[:, 5] = 2, 2
    tables = [spark.createDataFrame(t.tolist(), ", ".join(f"{n} double" for n in names)) for t in (earlier, new)]
    got = {r["feature"]: r for r in feature_drift.drift(*tables, names, RunFolder(spark)).collect()}
    assert sorted(got) == sorted(names)
    for i, name in enumerate(names):
        values = np.concatenate([earlier[:, i], new[:, i]])
        share = [np.searchsorted(np.sort(t[:, i]), values, side="right") / len(t) for t in (earlier, new)]
        assert abs(got[name]["drift"] - np.abs(share[0] - share[1]).max()) < 0.005
        assert np.allclose([got[name]["mean_earlier"], got[name]["mean_new"]], [earlier[:, i].mean(), new[:, i].mean()])
    empty = feature_drift.drift(tables[0], tables[1].limit(0), names, RunFolder(spark)).collect()
    assert len(empty) == 11 and all(r["mean_new"] is None and r["drift"] is None and r["mean_earlier"] is not None for r in empty)


def test_every_feature_has_a_drift(spark, small_folder):
    found = feature_drift.feature_drift(spark, small_folder).toPandas()
    assert sorted(found.feature) == sorted(FEATURE_COLUMNS)
    assert found.drift.between(0, 1).all() and found.drift.max() > 0.05

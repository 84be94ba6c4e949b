"""Size-checked joins: byte settings, the bounded row check, and both join paths of group parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.operators.group_features import Family, family_parts, join_parts, mean_aggregate
from claimscope.operators.joins import join_checked, parse_bytes, rows_exceed


@pytest.mark.parametrize(
    "text,value",
    [("10MB", 10 << 20), ("10485760b", 10485760), ("-1", -1), ("1g", 1 << 30), ("64k", 64 << 10), ("512", 512)],
)
def test_parse_bytes(text, value):
    assert parse_bytes(text) == value


def test_parse_bytes_rejects_text():
    with pytest.raises(ValueError):
        parse_bytes("ten megabytes")


def test_rows_exceed(spark):
    df = spark.range(0, 50, numPartitions=4)
    assert rows_exceed(df, 49)
    assert not rows_exceed(df, 50)
    assert not rows_exceed(df.where("id < 0"), 0)


def _claims(spark):
    return spark.createDataFrame(
        [
            ("C1", "P1", "B1", 100.0),
            ("C2", "P1", "B2", 300.0),
            ("C3", "P2", "B1", 50.0),
            ("C4", "P2", None, 70.0),
            ("C5", None, "B3", 10.0),
            ("C6", None, None, 5.0),
        ],
        "ClaimID string, Provider string, BeneID string, amount double",
    )


@pytest.mark.parametrize("row_id", [None, "row_id"])
@pytest.mark.parametrize("limit", [0, 1 << 30, 120])
def test_join_parts_same_values_on_every_path(spark, limit, row_id):
    # limit 0: every part by sort-merge; 1 GiB: every part broadcast; 120 bytes: mixed.
    claims = _claims(spark).withColumn("row_id", F.expr("cast(substring(ClaimID, 2) as bigint)"))
    agg, families = mean_aggregate(claims, ["Provider", "BeneID"], ["amount"])
    parts = family_parts(agg, families)
    rows, outputs = join_parts(claims, parts, limit=limit, row_id=row_id)
    assert rows.count() == 6
    got = {
        r["ClaimID"]: (r["p"], r["b"])
        for r in rows.select(
            "ClaimID", outputs["Provider_Avg_amount"].alias("p"), outputs["BeneID_Avg_amount"].alias("b")
        ).collect()
    }
    assert got == {
        "C1": (200.0, 75.0),
        "C2": (200.0, 300.0),
        "C3": (60.0, 75.0),
        "C4": (60.0, None),
        "C5": (None, 10.0),
        "C6": (None, None),
    }
    assert list(outputs) == ["Provider_Avg_amount", "BeneID_Avg_amount"]


def test_family_part_sizes_grow_with_rows(spark):
    claims = _claims(spark)
    agg, _ = mean_aggregate(claims, ["Provider", "BeneID"], ["amount"])
    fams = [Family(("Provider",), {"amount": "p"}), Family(("BeneID",), {"amount": "b"})]
    sizes = {p.keys: p.size_bytes for p in family_parts(agg, fams)}
    # Two non-null providers, three non-null members: the member part measures larger.
    assert 0 < sizes[("Provider",)] < sizes[("BeneID",)]


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_join_checked_keeps_rows_on_both_paths(spark, limit):
    claims = _claims(spark)
    members = spark.createDataFrame([("B1", 1), ("B2", 2), ("B2", 3)], "BeneID string, v int")
    out = join_checked(claims, members, "BeneID", "inner", limit=limit)
    # B2 repeats, so C2 repeats; C4 (null member) and C5 (unknown member) drop.
    assert sorted(r["ClaimID"] for r in out.collect()) == ["C1", "C2", "C2", "C3"]
    assert out.where(F.col("BeneID").isNull()).count() == 0

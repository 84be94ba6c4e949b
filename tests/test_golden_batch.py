"""The feature table of a hand-made batch equals values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.operators.matrix import standardize
from claimscope.plans.features import build_feature_table
from claimscope.sources.tables import ClaimInputs
from tests.fixtures import write_batch

COLUMNS = [
    "Provider", "ClaimID", "InscClaimAmtReimbursed", "DeductibleAmtPaid", "Admitted", "ChronicCond_Cancer",
    "RenalDiseaseIndicator", "WhetherDead", "AdmitForDays", "Provider_Avg_InscClaimAmtReimbursed",
    "ClmDiagnosisCode_1_Avg_InscClaimAmtReimbursed", "AttendingPhysician_Avg_InscClaimAmtReimbursed",
    "Provider_Avg_DeductibleAmtPaid", "Provider_Avg_AdmitForDays", "ClmCount_Provider",
    "ClmCount_Provider_AttendingPhysician", "ClmDiagnosisCode_1_class_1", "ClmProcedureCode_1_class_1",
]

# Expected rows after missing values became 0 (C3's member is unknown, so C3 drops;
# P3 is listed without claims and gets one empty row).
EXPECTED = [
    ("P1", "C1", 100, 10, 1, 1, 1 - 1, 0, 3, 140, 200, 60, 5, 2, 3, 2, 0.8, 0.6),
    ("P1", "C2", 300, 0, 1, 0, 1, 1, 1, 140, 200, 0, 5, 2, 3, 0, 0.8, 0.5),
    ("P1", "C4", 20, 0, 0, 1, 0, 0, 0, 140, 0, 60, 5, 2, 3, 2, 0.5, 0.5),
    ("P2", "C5", 40, 0, 0, 0, 0, 0, 0, 40, 40, 40, 0, 0, 2, 2, 0.5, 0.5),
    ("P2", "C5", 40, 0, 0, 0, 0, 0, 0, 40, 40, 40, 0, 0, 2, 2, 0.5, 0.5),
    ("P3", None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.5, 0.5),
]


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    folder = write_batch(spark, str(tmp_path_factory.mktemp("golden")))
    return build_feature_table(spark, ClaimInputs.in_folder(folder))


def _key(row):
    return (row[0], row[1] or "")


def test_feature_values(features):
    got = sorted((tuple(r) for r in features.select(*COLUMNS).collect()), key=_key)
    want = sorted(EXPECTED, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert g[2:] == pytest.approx(tuple(float(x) for x in w[2:]))


def test_feature_values_without_broadcast(spark, tmp_path_factory):
    # With broadcasting off every group family takes the sort-merge path over
    # skinny (row id, keys) rows; the values must not change.
    folder = write_batch(spark, str(tmp_path_factory.mktemp("golden_merge")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = build_feature_table(spark, ClaimInputs.in_folder(folder)).select(*COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    got = sorted((tuple(r) for r in rows), key=_key)
    want = sorted(EXPECTED, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert g[2:] == pytest.approx(tuple(float(x) for x in w[2:]))


def test_feature_table_has_ids_and_208_features(features):
    assert features.columns[:2] == ["Provider", "ClaimID"]
    assert len(features.columns) == 2 + 208
    assert all(t == "double" for _, t in features.dtypes[2:])


def test_zscores_use_population_std(features):
    scaled = standardize(features).select("Provider", "ClaimID", "InscClaimAmtReimbursed", "ClmCount_Provider")
    got = sorted((tuple(r) for r in scaled.collect()), key=_key)
    amt = {("P1", "C1"): 0.164045, ("P1", "C2"): 2.132581, ("P1", "C4"): -0.62337, ("P2", "C5"): -0.426516,
           ("P3", ""): -0.820223}
    count = {"P1": 0.780869, "P2": -0.156174, "P3": -2.030259}
    for provider, claim, a, n in got:
        assert a == pytest.approx(amt[(provider, claim or "")], abs=1e-5)
        assert n == pytest.approx(count[provider], abs=1e-5)


def test_constant_feature_scales_to_zero(features):
    scaled = standardize(features).select(F.max(F.abs("ClmProcedureCode_6_class_0")).alias("m")).first()
    assert scaled["m"] == 0.0

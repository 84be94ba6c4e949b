"""Malformed input stops the job where it must; flags treat NaN and null as 0."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.functions.columns import plain_procedure_code, threshold_flag
from claimscope.plans.preparation import member_recode, scan_claims, stay_days
from tests.fixtures import write_batch


def test_malformed_stay_date_fails(spark, tmp_path):
    folder = write_batch(spark, str(tmp_path), admission_c1="2009/01/01")
    with pytest.raises(Exception, match="malformed AdmissionDt"):
        stay_days(spark, folder).collect()


def test_impossible_stay_date_fails(spark, tmp_path):
    folder = write_batch(spark, str(tmp_path), admission_c1="2009-02-30")
    with pytest.raises(Exception, match="malformed AdmissionDt"):
        stay_days(spark, folder).collect()


def test_bad_renal_text_fails(spark, tmp_path):
    folder = write_batch(spark, str(tmp_path), renal_b2="yes")
    with pytest.raises(Exception, match="malformed RenalDiseaseIndicator"):
        member_recode(spark, folder).collect()


def test_bad_service_date_is_flagged_not_fatal(spark, tmp_path):
    folder = write_batch(spark, str(tmp_path))
    rows = {r["ClaimID"]: r for r in scan_claims(spark, folder).collect()}
    assert rows["C4"]["bad_service_date"] is True
    assert rows["C4"]["ClaimStartDt"] is None
    assert rows["C1"]["bad_service_date"] is False


def test_threshold_flag_edges(spark):
    df = spark.createDataFrame([(0.01,), (0.0099,), (float("nan"),), (None,), (1.0,)], "p double")
    got = [r[0] for r in df.select(threshold_flag(F.col("p"), 0.01)).collect()]
    assert got == [1, 0, 0, 0, 1]


def test_plain_procedure_code(spark):
    # Made-up codes, including a doubled ending and text that only looks numeric.
    df = spark.createDataFrame([("7092.0",), ("7092",), ("7092.0.0",), (" 81.0",), ("4.01",), (None,), (".0",)], "c string")
    got = [r[0] for r in df.select(plain_procedure_code(F.col("c"))).collect()]
    assert got == ["7092", "7092", "7092.0", " 81", "4.01", None, ""]

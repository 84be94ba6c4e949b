"""Header CSV inputs give the same feature table as the same rows in Parquet.

Claim extracts usually arrive as CSV.  The fixed schemas must keep ids and
codes as text (``7092`` must not become ``7092.0``), keep codes with spaces as
they are, and read empty cells as missing values.
"""

from __future__ import annotations

import os

import pytest

from claimscope.plans.features import build_feature_table
from claimscope.sources.tables import TABLE_SCHEMAS, ClaimInputs, read_table


def _write_csv_copies(spark, source: str, target: str) -> None:
    for name in TABLE_SCHEMAS:
        (
            spark.read.parquet(os.path.join(source, f"{name}.parquet"))
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(target, f"{name}.csv"))
        )


def test_csv_and_parquet_inputs_give_the_same_features(spark, odd_folder, tmp_path):
    _write_csv_copies(spark, odd_folder, str(tmp_path))
    from_parquet = build_feature_table(spark, ClaimInputs.in_folder(odd_folder))
    from_csv = build_feature_table(spark, ClaimInputs.in_folder(str(tmp_path), fmt="csv"))
    assert from_csv.schema == from_parquet.schema
    assert from_csv.count() == from_parquet.count() > 0
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_csv_codes_stay_text(spark, odd_folder, tmp_path):
    _write_csv_copies(spark, odd_folder, str(tmp_path))
    inputs = ClaimInputs.in_folder(str(tmp_path), fmt="csv")
    claims = inputs.read(spark, "inpatient_claims")
    assert dict(claims.dtypes)["ClmProcedureCode_1"] == "string"
    assert dict(claims.dtypes)["ClaimID"] == "string"
    original = ClaimInputs.in_folder(odd_folder).read(spark, "inpatient_claims")
    cols = ["ClaimID", "ClmProcedureCode_1", "ClmDiagnosisCode_1", "ClmAdmitDiagnosisCode"]
    assert claims.select(*cols).exceptAll(original.select(*cols)).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    schema = TABLE_SCHEMAS["provider_labels"]
    (tmp_path / "labels.csv").write_text("PotentialFraud,extra,Provider\nYes,1,PRV1\n")
    table = read_table(spark, str(tmp_path / "labels.csv"), schema, "csv")
    assert table.select("Provider", "PotentialFraud").collect() == [("PRV1", "Yes")]
    (tmp_path / "short.csv").write_text("Provider\nPRV1\n")
    with pytest.raises(ValueError, match="PotentialFraud"):
        read_table(spark, str(tmp_path / "short.csv"), schema, "csv")

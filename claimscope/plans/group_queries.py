"""Named results of the group features: one query per mean key and per count key set.

Each query prepares the claim table (its reused parts written once), runs the
one grouping needed and sets the result on every prepared row.  The SQL
constants give the same results for DuckDB as window functions, guarded so a
null key gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.group_features import (
    MEAN_MEASURES,
    attach_families,
    count_aggregate,
    count_column,
    mean_aggregate,
    mean_column,
)
from claimscope.plans.features import prepared_claims
from claimscope.plans.preparation import PREPARED_CLAIMS_SQL
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

# Means of the nine measures over the prepared rows sharing {key}; null key, null mean.
MEAN_BY_KEY_SQL_TEMPLATE = """SELECT ClaimID, Provider{key_column},
    CASE WHEN {key} IS NOT NULL THEN avg(InscClaimAmtReimbursed) OVER (PARTITION BY {key}) END AS {key}_Avg_InscClaimAmtReimbursed,
    CASE WHEN {key} IS NOT NULL THEN avg(DeductibleAmtPaid) OVER (PARTITION BY {key}) END AS {key}_Avg_DeductibleAmtPaid,
    CASE WHEN {key} IS NOT NULL THEN avg(IPAnnualReimbursementAmt) OVER (PARTITION BY {key}) END AS {key}_Avg_IPAnnualReimbursementAmt,
    CASE WHEN {key} IS NOT NULL THEN avg(IPAnnualDeductibleAmt) OVER (PARTITION BY {key}) END AS {key}_Avg_IPAnnualDeductibleAmt,
    CASE WHEN {key} IS NOT NULL THEN avg(OPAnnualReimbursementAmt) OVER (PARTITION BY {key}) END AS {key}_Avg_OPAnnualReimbursementAmt,
    CASE WHEN {key} IS NOT NULL THEN avg(OPAnnualDeductibleAmt) OVER (PARTITION BY {key}) END AS {key}_Avg_OPAnnualDeductibleAmt,
    CASE WHEN {key} IS NOT NULL THEN avg(NoOfMonths_PartACov) OVER (PARTITION BY {key}) END AS {key}_Avg_NoOfMonths_PartACov,
    CASE WHEN {key} IS NOT NULL THEN avg(NoOfMonths_PartBCov) OVER (PARTITION BY {key}) END AS {key}_Avg_NoOfMonths_PartBCov,
    CASE WHEN {key} IS NOT NULL THEN avg(AdmitForDays) OVER (PARTITION BY {key}) END AS {key}_Avg_AdmitForDays
FROM prepared"""

# Non-null ClaimID count over the prepared rows sharing Provider and {key}.
COUNT_BY_PROVIDER_AND_KEY_SQL_TEMPLATE = """SELECT ClaimID, Provider, {key},
    CASE WHEN Provider IS NOT NULL AND {key} IS NOT NULL
         THEN count(ClaimID) OVER (PARTITION BY Provider, {key}) END AS ClmCount_Provider_{key}
FROM prepared"""

# Non-null ClaimID count over the prepared rows sharing Provider.
COUNT_BY_PROVIDER_SQL = (
    "WITH "
    + PREPARED_CLAIMS_SQL
    + """
SELECT ClaimID, Provider,
    CASE WHEN Provider IS NOT NULL THEN count(ClaimID) OVER (PARTITION BY Provider) END AS ClmCount_Provider
FROM prepared"""
)


def mean_by_key_sql(key: str) -> str:
    key_column = "" if key == "Provider" else f", {key}"
    return "WITH " + PREPARED_CLAIMS_SQL + "\n" + MEAN_BY_KEY_SQL_TEMPLATE.format(key=key, key_column=key_column)


def count_by_provider_and_key_sql(key: str) -> str:
    return "WITH " + PREPARED_CLAIMS_SQL + "\n" + COUNT_BY_PROVIDER_AND_KEY_SQL_TEMPLATE.format(key=key)


def _prepared(spark: SparkSession, folder: str, columns: Sequence[str]) -> tuple[DataFrame, RunFolder]:
    """The prepared claims with their ids and ``columns``; nothing else is written."""
    run = RunFolder(spark)
    return prepared_claims(spark, ClaimInputs.in_folder(folder), run, ["ClaimID", "Provider", *columns]), run


def means_by_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """``ClaimID, Provider, <key>`` and the nine ``<key>_Avg_<measure>`` per prepared row."""
    prepared, run = _prepared(spark, folder, [key, *MEAN_MEASURES])
    agg, families = mean_aggregate(prepared, [key])
    rows = attach_families(prepared, agg, families, run.materialize, f"means_{key}")
    ids = ["ClaimID", "Provider"] + ([] if key == "Provider" else [key])
    return rows.select(*ids, *[mean_column(key, m) for m in MEAN_MEASURES])


def counts_by_keys(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """``ClaimID, Provider``, the extra key and ``ClmCount_<keys>`` per prepared row."""
    prepared, run = _prepared(spark, folder, keys)
    agg, families = count_aggregate(prepared, [list(keys)])
    rows = attach_families(prepared, agg, families, run.materialize, "counts_" + "_".join(keys))
    ids = ["ClaimID", "Provider"] + [k for k in keys if k != "Provider"]
    return rows.select(*ids, count_column(keys))


def mean_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Average claim and member measures of each row's provider."""
    return means_by_key(spark, folder, "Provider")


def mean_by_member(spark: SparkSession, folder: str) -> DataFrame:
    """Average claim and member measures of each row's member."""
    return means_by_key(spark, folder, "BeneID")


def mean_by_other_physician(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per other physician."""
    return means_by_key(spark, folder, "OtherPhysician")


def mean_by_operating_physician(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per operating physician."""
    return means_by_key(spark, folder, "OperatingPhysician")


def mean_by_attending_physician(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per attending physician."""
    return means_by_key(spark, folder, "AttendingPhysician")


def mean_by_diagnosis_group(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per diagnosis group code."""
    return means_by_key(spark, folder, "DiagnosisGroupCode")


def mean_by_admit_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per admitting diagnosis code."""
    return means_by_key(spark, folder, "ClmAdmitDiagnosisCode")


def mean_by_procedure_1(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per procedure code in position 1 (plain form)."""
    return means_by_key(spark, folder, "ClmProcedureCode_1")


def mean_by_procedure_2(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per procedure code in position 2 (plain form)."""
    return means_by_key(spark, folder, "ClmProcedureCode_2")


def mean_by_procedure_3(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per procedure code in position 3 (plain form)."""
    return means_by_key(spark, folder, "ClmProcedureCode_3")


def mean_by_diagnosis_1(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per diagnosis code in position 1."""
    return means_by_key(spark, folder, "ClmDiagnosisCode_1")


def mean_by_diagnosis_2(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per diagnosis code in position 2."""
    return means_by_key(spark, folder, "ClmDiagnosisCode_2")


def mean_by_diagnosis_3(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per diagnosis code in position 3."""
    return means_by_key(spark, folder, "ClmDiagnosisCode_3")


def mean_by_diagnosis_4(spark: SparkSession, folder: str) -> DataFrame:
    """Average measures per diagnosis code in position 4."""
    return means_by_key(spark, folder, "ClmDiagnosisCode_4")


def count_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider (0 for a listed provider without claims)."""
    return counts_by_keys(spark, folder, ["Provider"])


def count_provider_member(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and member."""
    return counts_by_keys(spark, folder, ["Provider", "BeneID"])


def count_provider_attending(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and attending physician."""
    return counts_by_keys(spark, folder, ["Provider", "AttendingPhysician"])


def count_provider_other(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and other physician."""
    return counts_by_keys(spark, folder, ["Provider", "OtherPhysician"])


def count_provider_operating(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and operating physician."""
    return counts_by_keys(spark, folder, ["Provider", "OperatingPhysician"])


def count_provider_procedure_1(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and procedure code 1."""
    return counts_by_keys(spark, folder, ["Provider", "ClmProcedureCode_1"])


def count_provider_procedure_2(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and procedure code 2."""
    return counts_by_keys(spark, folder, ["Provider", "ClmProcedureCode_2"])


def count_provider_procedure_3(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and procedure code 3."""
    return counts_by_keys(spark, folder, ["Provider", "ClmProcedureCode_3"])


def count_provider_procedure_4(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and procedure code 4."""
    return counts_by_keys(spark, folder, ["Provider", "ClmProcedureCode_4"])


def count_provider_procedure_5(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and procedure code 5."""
    return counts_by_keys(spark, folder, ["Provider", "ClmProcedureCode_5"])


def count_provider_admit_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and admitting diagnosis."""
    return counts_by_keys(spark, folder, ["Provider", "ClmAdmitDiagnosisCode"])


def count_provider_diagnosis_1(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 1."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_1"])


def count_provider_diagnosis_2(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 2."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_2"])


def count_provider_diagnosis_3(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 3."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_3"])


def count_provider_diagnosis_4(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 4."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_4"])


def count_provider_diagnosis_5(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 5."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_5"])


def count_provider_diagnosis_6(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 6."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_6"])


def count_provider_diagnosis_7(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 7."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_7"])


def count_provider_diagnosis_8(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 8."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_8"])


def count_provider_diagnosis_9(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis code 9."""
    return counts_by_keys(spark, folder, ["Provider", "ClmDiagnosisCode_9"])


def count_provider_diagnosis_group(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per provider and diagnosis group."""
    return counts_by_keys(spark, folder, ["Provider", "DiagnosisGroupCode"])


# SQL statement of each query's result, named for what it computes.
MEAN_BY_PROVIDER_SQL = mean_by_key_sql("Provider")
MEAN_BY_MEMBER_SQL = mean_by_key_sql("BeneID")
MEAN_BY_OTHER_PHYSICIAN_SQL = mean_by_key_sql("OtherPhysician")
MEAN_BY_OPERATING_PHYSICIAN_SQL = mean_by_key_sql("OperatingPhysician")
MEAN_BY_ATTENDING_PHYSICIAN_SQL = mean_by_key_sql("AttendingPhysician")
MEAN_BY_DIAGNOSIS_GROUP_SQL = mean_by_key_sql("DiagnosisGroupCode")
MEAN_BY_ADMIT_DIAGNOSIS_SQL = mean_by_key_sql("ClmAdmitDiagnosisCode")
MEAN_BY_PROCEDURE_1_SQL = mean_by_key_sql("ClmProcedureCode_1")
MEAN_BY_PROCEDURE_2_SQL = mean_by_key_sql("ClmProcedureCode_2")
MEAN_BY_PROCEDURE_3_SQL = mean_by_key_sql("ClmProcedureCode_3")
MEAN_BY_DIAGNOSIS_1_SQL = mean_by_key_sql("ClmDiagnosisCode_1")
MEAN_BY_DIAGNOSIS_2_SQL = mean_by_key_sql("ClmDiagnosisCode_2")
MEAN_BY_DIAGNOSIS_3_SQL = mean_by_key_sql("ClmDiagnosisCode_3")
MEAN_BY_DIAGNOSIS_4_SQL = mean_by_key_sql("ClmDiagnosisCode_4")

COUNT_BY_PROVIDER_MEMBER_SQL = count_by_provider_and_key_sql("BeneID")
COUNT_BY_PROVIDER_ATTENDING_SQL = count_by_provider_and_key_sql("AttendingPhysician")
COUNT_BY_PROVIDER_OTHER_SQL = count_by_provider_and_key_sql("OtherPhysician")
COUNT_BY_PROVIDER_OPERATING_SQL = count_by_provider_and_key_sql("OperatingPhysician")
COUNT_BY_PROVIDER_PROCEDURE_1_SQL = count_by_provider_and_key_sql("ClmProcedureCode_1")
COUNT_BY_PROVIDER_PROCEDURE_2_SQL = count_by_provider_and_key_sql("ClmProcedureCode_2")
COUNT_BY_PROVIDER_PROCEDURE_3_SQL = count_by_provider_and_key_sql("ClmProcedureCode_3")
COUNT_BY_PROVIDER_PROCEDURE_4_SQL = count_by_provider_and_key_sql("ClmProcedureCode_4")
COUNT_BY_PROVIDER_PROCEDURE_5_SQL = count_by_provider_and_key_sql("ClmProcedureCode_5")
COUNT_BY_PROVIDER_ADMIT_DIAGNOSIS_SQL = count_by_provider_and_key_sql("ClmAdmitDiagnosisCode")
COUNT_BY_PROVIDER_DIAGNOSIS_1_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_1")
COUNT_BY_PROVIDER_DIAGNOSIS_2_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_2")
COUNT_BY_PROVIDER_DIAGNOSIS_3_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_3")
COUNT_BY_PROVIDER_DIAGNOSIS_4_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_4")
COUNT_BY_PROVIDER_DIAGNOSIS_5_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_5")
COUNT_BY_PROVIDER_DIAGNOSIS_6_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_6")
COUNT_BY_PROVIDER_DIAGNOSIS_7_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_7")
COUNT_BY_PROVIDER_DIAGNOSIS_8_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_8")
COUNT_BY_PROVIDER_DIAGNOSIS_9_SQL = count_by_provider_and_key_sql("ClmDiagnosisCode_9")
COUNT_BY_PROVIDER_DIAGNOSIS_GROUP_SQL = count_by_provider_and_key_sql("DiagnosisGroupCode")

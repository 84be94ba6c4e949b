"""Named results of the preparation steps, each a function of (spark, folder).

``folder`` holds the inputs as ``<table>.parquet``.  Each function returns a
lazy DataFrame; the SQL constants beside them state the same results for
DuckDB over the same tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.prepare import recode_members, stack_claims, type_claims
from claimscope.plans.features import prepared_claims, report_bad_service_dates
from claimscope.sources.schemas import CHRONIC_CONDITIONS, DIAGNOSIS_POSITIONS, PROCEDURE_POSITIONS
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

UNION_COLUMNS = [
    "ClaimID",
    "BeneID",
    "Provider",
    "Admitted",
    "ClaimStartDt",
    "ClaimEndDt",
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    "AttendingPhysician",
    "OperatingPhysician",
    "OtherPhysician",
    "AdmissionDt",
    "DischargeDt",
    "DiagnosisGroupCode",
    "ClmAdmitDiagnosisCode",
    *DIAGNOSIS_POSITIONS,
    *PROCEDURE_POSITIONS,
]

# Both claim sources stacked by column name, Admitted 1 / 0, every row kept.
STACKED_CLAIMS_SQL = """
stacked AS (
    SELECT *, 1 AS Admitted FROM inpatient_claims
    UNION ALL BY NAME
    SELECT *, 0 AS Admitted FROM outpatient_claims
)"""

# The prepared claim table: procedure codes without a trailing '.0', stay
# length, members attached (inner join), listed providers without claims
# added by a full outer join.
PREPARED_CLAIMS_SQL = (
    STACKED_CLAIMS_SQL
    + r""",
typed AS (
    SELECT * REPLACE (
        regexp_replace(ClmProcedureCode_1, '\.0$', '') AS ClmProcedureCode_1,
        regexp_replace(ClmProcedureCode_2, '\.0$', '') AS ClmProcedureCode_2,
        regexp_replace(ClmProcedureCode_3, '\.0$', '') AS ClmProcedureCode_3,
        regexp_replace(ClmProcedureCode_4, '\.0$', '') AS ClmProcedureCode_4,
        regexp_replace(ClmProcedureCode_5, '\.0$', '') AS ClmProcedureCode_5,
        regexp_replace(ClmProcedureCode_6, '\.0$', '') AS ClmProcedureCode_6
    ),
    CAST(date_diff('day', CAST(strptime(AdmissionDt, '%Y-%m-%d') AS DATE),
                   CAST(strptime(DischargeDt, '%Y-%m-%d') AS DATE)) + 1 AS INTEGER) AS AdmitForDays
    FROM stacked
),
with_members AS (
    SELECT t.*, b.* EXCLUDE (BeneID)
    FROM typed t JOIN beneficiaries b ON t.BeneID = b.BeneID
),
prepared AS (
    SELECT COALESCE(m.Provider, p.Provider) AS Provider, m.* EXCLUDE (Provider)
    FROM with_members m FULL OUTER JOIN provider_list p ON m.Provider = p.Provider
)"""
)

CLAIMS_UNION_SQL = (
    "WITH "
    + STACKED_CLAIMS_SQL
    + "\nSELECT "
    + ", ".join(UNION_COLUMNS)
    + "\nFROM stacked"
)

SCAN_CLAIMS_SQL = (
    "WITH "
    + STACKED_CLAIMS_SQL
    + r""",
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(ClaimStartDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(ClaimStartDt, '%Y-%m-%d') AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(ClaimEndDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(ClaimEndDt, '%Y-%m-%d') AS DATE) END AS end_date
    FROM stacked
)
SELECT ClaimID, BeneID, Provider, Admitted,
       start_date AS ClaimStartDt, end_date AS ClaimEndDt,
       CAST(strptime(AdmissionDt, '%Y-%m-%d') AS DATE) AS AdmissionDt,
       CAST(strptime(DischargeDt, '%Y-%m-%d') AS DATE) AS DischargeDt,
       InscClaimAmtReimbursed, DeductibleAmtPaid,
       (start_date IS NULL OR end_date IS NULL) AS bad_service_date
FROM dated"""
)

CLAIMS_MEMBERS_SQL = (
    "WITH "
    + STACKED_CLAIMS_SQL
    + """
SELECT s.ClaimID, s.BeneID, s.Provider, s.Admitted, s.InscClaimAmtReimbursed,
       b.DOB, b.DOD, b.IPAnnualReimbursementAmt
FROM stacked s JOIN beneficiaries b ON s.BeneID = b.BeneID"""
)

CLAIMS_PROVIDERS_SQL = "WITH " + PREPARED_CLAIMS_SQL + "\nSELECT ClaimID, BeneID, Provider, Admitted FROM prepared"

MEMBER_RECODE_SQL = (
    """SELECT BeneID, DOD,
       CASE WHEN RenalDiseaseIndicator = 'Y' THEN CAST(1 AS BIGINT)
            ELSE CAST(RenalDiseaseIndicator AS BIGINT) END AS RenalDiseaseIndicator,
       CASE WHEN DOD IS NOT NULL THEN 1 ELSE 0 END AS WhetherDead,
       """
    + ",\n       ".join(f"CASE WHEN {c} = 2 THEN CAST(0 AS BIGINT) ELSE {c} END AS {c}" for c in CHRONIC_CONDITIONS)
    + "\nFROM beneficiaries"
)

STAY_DAYS_SQL = (
    "WITH "
    + STACKED_CLAIMS_SQL
    + """
SELECT ClaimID, Admitted,
       CAST(date_diff('day', CAST(strptime(AdmissionDt, '%Y-%m-%d') AS DATE),
                      CAST(strptime(DischargeDt, '%Y-%m-%d') AS DATE)) + 1 AS INTEGER) AS AdmitForDays
FROM stacked"""
)

PROCEDURE_CODE_NORMALISE_SQL = (
    "WITH "
    + STACKED_CLAIMS_SQL
    + "\nSELECT ClaimID, Admitted,\n       "
    + ",\n       ".join(rf"regexp_replace({c}, '\.0$', '') AS {c}" for c in PROCEDURE_POSITIONS)
    + "\nFROM stacked"
)


def _stacked(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ClaimInputs.in_folder(folder)
    return stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims"))


def scan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Both claim sources with typed dates and amounts and a bad-service-date flag.

    The number of rows with a service date that is not a valid date is logged.
    """
    typed = type_claims(_stacked(spark, folder))
    report_bad_service_dates(typed)
    return typed.select(
        "ClaimID",
        "BeneID",
        "Provider",
        "Admitted",
        "ClaimStartDt",
        "ClaimEndDt",
        "AdmissionDt",
        "DischargeDt",
        "InscClaimAmtReimbursed",
        "DeductibleAmtPaid",
        "bad_service_date",
    )


def claims_union(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient and outpatient claims in one table with ``Admitted``, values unchanged."""
    return _stacked(spark, folder).select(*UNION_COLUMNS)


def claims_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked claims joined to their member rows (claims of unknown members drop)."""
    inputs = ClaimInputs.in_folder(folder)
    from claimscope.operators.prepare import attach_members

    joined = attach_members(_stacked(spark, folder), inputs.read(spark, "beneficiaries"))
    return joined.select(
        "ClaimID", "BeneID", "Provider", "Admitted", "InscClaimAmtReimbursed", "DOB", "DOD", "IPAnnualReimbursementAmt"
    )


def claims_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared claim rows plus one empty row per listed provider without claims."""
    columns = ["ClaimID", "BeneID", "Provider", "Admitted"]
    return prepared_claims(spark, ClaimInputs.in_folder(folder), RunFolder(spark), columns).select(*columns)


def member_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Member flags as 0/1 indicators and the death indicator."""
    members = recode_members(ClaimInputs.in_folder(folder).read(spark, "beneficiaries"))
    return members.select("BeneID", "DOD", "RenalDiseaseIndicator", "WhetherDead", *CHRONIC_CONDITIONS)


def stay_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length in days per stacked claim row (null for visits)."""
    return type_claims(_stacked(spark, folder)).select("ClaimID", "Admitted", "AdmitForDays")


def procedure_code_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure codes of every stacked claim row in plain form."""
    typed = _stacked(spark, folder)
    from claimscope.functions.columns import plain_procedure_code

    return typed.select("ClaimID", "Admitted", *[plain_procedure_code(F.col(c)).alias(c) for c in PROCEDURE_POSITIONS])

"""Fixed input schemas and the named column families of the claims job.

Every input is read with one of these schemas, never with inference: ids and
codes are always text, so inpatient and outpatient claims stack safely and a
code such as ``7092`` is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


def _doubles(*names: str) -> list[StructField]:
    return [StructField(n, DoubleType(), True) for n in names]


def _longs(*names: str) -> list[StructField]:
    return [StructField(n, LongType(), True) for n in names]


DIAGNOSIS_POSITIONS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_POSITIONS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]
PHYSICIANS = ["AttendingPhysician", "OperatingPhysician", "OtherPhysician"]

# Chronic condition flags of a member, coded 1 = has it, 2 = has not.
CHRONIC_CONDITIONS = [
    "ChronicCond_Alzheimer",
    "ChronicCond_Heartfailure",
    "ChronicCond_KidneyDisease",
    "ChronicCond_Cancer",
    "ChronicCond_ObstrPulmonary",
    "ChronicCond_Depression",
    "ChronicCond_Diabetes",
    "ChronicCond_IschemicHeart",
    "ChronicCond_Osteoporasis",
    "ChronicCond_rheumatoidarthritis",
    "ChronicCond_stroke",
]

ANNUAL_AMOUNTS = [
    "IPAnnualReimbursementAmt",
    "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt",
    "OPAnnualDeductibleAmt",
]

COVERAGE_MONTHS = ["NoOfMonths_PartACov", "NoOfMonths_PartBCov"]

OUTPATIENT_SCHEMA = StructType(
    _strings("ClaimID", "BeneID", "ClaimStartDt", "ClaimEndDt", "Provider")
    + _doubles("InscClaimAmtReimbursed")
    + _strings(*PHYSICIANS, "ClmAdmitDiagnosisCode")
    + _doubles("DeductibleAmtPaid")
    + _strings(*DIAGNOSIS_POSITIONS, *PROCEDURE_POSITIONS)
)

# Inpatient claims carry the stay dates and the diagnosis group on top.
INPATIENT_SCHEMA = StructType(
    _strings("ClaimID", "BeneID", "ClaimStartDt", "ClaimEndDt", "Provider")
    + _doubles("InscClaimAmtReimbursed")
    + _strings(*PHYSICIANS, "AdmissionDt", "ClmAdmitDiagnosisCode")
    + _doubles("DeductibleAmtPaid")
    + _strings("DischargeDt", "DiagnosisGroupCode")
    + _strings(*DIAGNOSIS_POSITIONS, *PROCEDURE_POSITIONS)
)

BENEFICIARY_SCHEMA = StructType(
    _strings("BeneID", "DOB", "DOD")
    + _longs("Gender", "Race")
    + _strings("RenalDiseaseIndicator", "State", "County")
    + _longs(*COVERAGE_MONTHS, *CHRONIC_CONDITIONS)
    + _doubles(*ANNUAL_AMOUNTS)
)

PROVIDER_LIST_SCHEMA = StructType(_strings("Provider"))

PROVIDER_LABEL_SCHEMA = StructType(_strings("Provider", "PotentialFraud"))

ENCODING_SCHEMA = StructType(_strings("code") + _doubles("p0", "p1"))

# Column order of the stacked claim table: inpatient order, Admitted last.
CLAIM_COLUMNS = [f.name for f in INPATIENT_SCHEMA.fields]
INPATIENT_ONLY = ["AdmissionDt", "DischargeDt", "DiagnosisGroupCode"]

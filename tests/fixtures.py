"""A hand-made claims batch small enough to check every feature by hand.

All ids, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from claimscope.sources.schemas import (
    BENEFICIARY_SCHEMA,
    ENCODING_SCHEMA,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROVIDER_LABEL_SCHEMA,
    PROVIDER_LIST_SCHEMA,
)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def inpatient_rows(admission_c1: str = "2009-01-01"):
    s = INPATIENT_SCHEMA
    return [
        _row(s, ClaimID="C1", BeneID="B1", Provider="P1", InscClaimAmtReimbursed=100.0, DeductibleAmtPaid=10.0,
             AdmissionDt=admission_c1, DischargeDt="2009-01-03", ClaimStartDt="2009-01-01", ClaimEndDt="2009-01-03",
             AttendingPhysician="D1", ClmProcedureCode_1="7092.0", ClmDiagnosisCode_1="X1"),
        _row(s, ClaimID="C2", BeneID="B2", Provider="P1", InscClaimAmtReimbursed=300.0, DeductibleAmtPaid=None,
             AdmissionDt="2009-02-01", DischargeDt="2009-02-01", ClaimStartDt="2009-02-01", ClaimEndDt="2009-02-01",
             ClmDiagnosisCode_1="X1"),
        _row(s, ClaimID="C3", BeneID="B9", Provider="P2", InscClaimAmtReimbursed=50.0, DeductibleAmtPaid=5.0,
             AdmissionDt="2009-03-01", DischargeDt="2009-03-02", ClaimStartDt="2009-03-01", ClaimEndDt="2009-03-02",
             AttendingPhysician="D2", ClmProcedureCode_1="7092.0", ClmDiagnosisCode_1="X2"),
    ]


def outpatient_rows():
    s = OUTPATIENT_SCHEMA
    visit = dict(ClaimID="C5", BeneID="B3", Provider="P2", InscClaimAmtReimbursed=40.0, DeductibleAmtPaid=0.0,
                 ClaimStartDt="2009-04-01", ClaimEndDt="2009-04-01", AttendingPhysician="D2", ClmDiagnosisCode_1="X2")
    return [
        _row(s, ClaimID="C4", BeneID="B1", Provider="P1", InscClaimAmtReimbursed=20.0, DeductibleAmtPaid=0.0,
             ClaimStartDt="2009/04/01", ClaimEndDt="2009-04-01", AttendingPhysician="D1"),
        _row(s, **visit),
        _row(s, **visit),  # an exact repeat, which stays
    ]


def member_rows(renal_b2: str = "Y"):
    s = BENEFICIARY_SCHEMA
    common = dict(DOB="1940-01-01", Gender=1, Race=1, State="10", County="100", NoOfMonths_PartACov=12,
                  NoOfMonths_PartBCov=12, IPAnnualReimbursementAmt=0.0, IPAnnualDeductibleAmt=0.0,
                  OPAnnualReimbursementAmt=0.0, OPAnnualDeductibleAmt=0.0,
                  **{c.name: 1 for c in s.fields if c.name.startswith("ChronicCond_")})
    return [
        _row(s, **{**common, "BeneID": "B1", "ChronicCond_Cancer": 1, "RenalDiseaseIndicator": "0"}),
        _row(s, **{**common, "BeneID": "B2", "ChronicCond_Cancer": 2, "RenalDiseaseIndicator": renal_b2,
                   "DOD": "2009-06-01"}),
        _row(s, **{**common, "BeneID": "B3", "ChronicCond_Cancer": 2, "RenalDiseaseIndicator": "0"}),
    ]


def write_batch(spark: SparkSession, folder: str, admission_c1: str = "2009-01-01", renal_b2: str = "Y") -> str:
    tables = {
        "inpatient_claims": (inpatient_rows(admission_c1), INPATIENT_SCHEMA),
        "outpatient_claims": (outpatient_rows(), OUTPATIENT_SCHEMA),
        "beneficiaries": (member_rows(renal_b2), BENEFICIARY_SCHEMA),
        "provider_list": ([("P1",), ("P3",)], PROVIDER_LIST_SCHEMA),
        "provider_labels": ([("P2", "Yes")], PROVIDER_LABEL_SCHEMA),
        "diagnosis_encoding": ([("X1", 0.2, 0.8)], ENCODING_SCHEMA),
        "procedure_encoding": ([("7092", 0.4, 0.6)], ENCODING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

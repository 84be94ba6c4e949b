"""Named results of the code encodings: applying the fitted lookups and fitting them.

Applying: every diagnosis (or procedure) code column of a prepared row gets
the class shares of its code, 0.5 / 0.5 when the code is unknown or null.
Fitting: per code, the share of its cells on claims of providers labelled
fraud, over the stacked claims of labelled providers; the lookup is written
as a table ``code, p0, p1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.encoding import (
    DIAGNOSIS_CODE_COLUMNS,
    DIAGNOSIS_ENCODED,
    PROCEDURE_CODE_COLUMNS,
    PROCEDURE_ENCODED,
    fit_encoding,
    target_encode,
)
from claimscope.operators.prepare import stack_claims, type_claims
from claimscope.plans.features import prepared_claims
from claimscope.plans.preparation import PREPARED_CLAIMS_SQL, STACKED_CLAIMS_SQL
from claimscope.sources.store import KeyedStore, RunFolder, new_attempt_name
from claimscope.sources.tables import ClaimInputs


def _encode_sql(columns: list[str], lookup: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN {lookup} e{i} ON p.{c} = e{i}.code" for i, c in enumerate(columns)
    )
    values = ",\n       ".join(
        f"COALESCE(e{i}.p0, 0.5) AS {c}_class_0, COALESCE(e{i}.p1, 0.5) AS {c}_class_1"
        for i, c in enumerate(columns)
    )
    return f"WITH {PREPARED_CLAIMS_SQL}\nSELECT p.ClaimID, p.Provider,\n       {values}\nFROM prepared p\n{joins}"


def _fit_sql(columns: list[str], plain: bool) -> str:
    cells = ", ".join(
        (rf"regexp_replace({c}, '\.0$', '')" if plain else c) for c in columns
    )
    return (
        "WITH "
        + STACKED_CLAIMS_SQL
        + f""",
cells AS (
    SELECT Provider, unnest([{cells}]) AS code FROM stacked
),
labelled AS (
    SELECT c.code, l.PotentialFraud = 'Yes' AS fraud
    FROM cells c JOIN provider_labels l ON c.Provider = l.Provider
    WHERE c.code IS NOT NULL
),
shares AS (
    SELECT code, CAST(count(*) FILTER (WHERE fraud) AS DOUBLE) / count(*) AS p1
    FROM labelled GROUP BY code
)
SELECT code, 1.0 - p1 AS p0, p1 FROM shares"""
    )


# Diagnosis code columns replaced by the lookup's class shares.
TARGET_ENCODE_DIAGNOSIS_SQL = _encode_sql(DIAGNOSIS_CODE_COLUMNS, "diagnosis_encoding")
# Procedure code columns (plain form) replaced by the lookup's class shares.
TARGET_ENCODE_PROCEDURE_SQL = _encode_sql(PROCEDURE_CODE_COLUMNS, "procedure_encoding")
# Fraud share per diagnosis code over labelled providers' claim cells.
FIT_DIAGNOSIS_ENCODING_SQL = _fit_sql(DIAGNOSIS_CODE_COLUMNS, plain=False)
# Fraud share per procedure code (plain form) over labelled providers' claim cells.
FIT_PROCEDURE_ENCODING_SQL = _fit_sql(PROCEDURE_CODE_COLUMNS, plain=True)


def _encoded(spark: SparkSession, folder: str, lookup: str, columns: list[str], names: list[str]) -> DataFrame:
    inputs = ClaimInputs.in_folder(folder)
    prepared = prepared_claims(spark, inputs, RunFolder(spark), ["ClaimID", "Provider", *columns])
    rows = target_encode(prepared, inputs.read(spark, lookup), columns)
    return rows.select("ClaimID", "Provider", *names)


def target_encode_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares of the 12 diagnosis code columns of every prepared row."""
    return _encoded(spark, folder, "diagnosis_encoding", DIAGNOSIS_CODE_COLUMNS, DIAGNOSIS_ENCODED)


def target_encode_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares of the 6 procedure code columns of every prepared row."""
    return _encoded(spark, folder, "procedure_encoding", PROCEDURE_CODE_COLUMNS, PROCEDURE_ENCODED)


def fit_and_store_encoding(spark: SparkSession, inputs: ClaimInputs, family: str) -> str:
    """Fit one family's lookup from labelled claims and write it; returns its path."""
    columns = DIAGNOSIS_CODE_COLUMNS if family == "diagnosis" else PROCEDURE_CODE_COLUMNS
    claims = type_claims(stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims")))
    lookup = fit_encoding(claims, inputs.read(spark, "provider_labels"), columns)
    path = KeyedStore(spark, f"encodings/{family}").new_attempt(new_attempt_name())
    lookup.write.mode("errorifexists").parquet(path)
    return path


def _fitted(spark: SparkSession, folder: str, family: str) -> DataFrame:
    path = fit_and_store_encoding(spark, ClaimInputs.in_folder(folder), family)
    return spark.read.parquet(path).select("code", "p0", "p1")


def fit_diagnosis_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis lookup fitted from labelled providers' claims, as written."""
    return _fitted(spark, folder, "diagnosis")


def fit_procedure_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure lookup fitted from labelled providers' claims, as written."""
    return _fitted(spark, folder, "procedure")

"""Target (response) encoding of diagnosis and procedure codes.

Encoding: each code column of a family is replaced by the two class shares
``(p0, p1)`` of its code in the family's lookup, ``(0.5, 0.5)`` for a code the
lookup lacks or a null code.  The lookup has a fixed size (one row per known
code), is measured once and broadcast, so encoding never shuffles the claims.

Fitting: every non-null code cell of a labelled provider's claims counts once;
``p1`` is the share of those cells that belong to providers labelled fraud.
Cells are first counted per (provider, code) with map-side aggregation, so the
label join and the final aggregate see one row per pair, not per claim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.joins import join_checked, measure_bytes
from claimscope.sources.schemas import DIAGNOSIS_POSITIONS, PROCEDURE_POSITIONS

# Code columns of each family, in feature order.
DIAGNOSIS_CODE_COLUMNS = [*DIAGNOSIS_POSITIONS, "DiagnosisGroupCode", "ClmAdmitDiagnosisCode"]
PROCEDURE_CODE_COLUMNS = list(PROCEDURE_POSITIONS)

UNKNOWN_SHARE = 0.5


def encoded_columns(code_columns: Sequence[str]) -> list[str]:
    return [f"{c}_class_{k}" for c in code_columns for k in (0, 1)]


DIAGNOSIS_ENCODED = encoded_columns(DIAGNOSIS_CODE_COLUMNS)
PROCEDURE_ENCODED = encoded_columns(PROCEDURE_CODE_COLUMNS)


def target_encode_packed(
    rows: DataFrame, lookup: DataFrame, code_columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Join the lookup once per code column; returns rows and the output expressions.

    ``lookup`` has unique ``code`` and columns ``p0``, ``p1``.  Codes match as
    exact text; ``rows`` should already hold codes in the lookup's form.  Each
    column's pair arrives as one array, so a long chain carries one field per
    column.
    """
    table = lookup.select("code", "p0", "p1")
    size = measure_bytes(table)
    out = rows
    outputs: dict[str, Column] = {}
    for c in code_columns:
        packed = f"encoded__{c}"
        side = table.select(F.col("code").alias(c), F.array("p0", "p1").alias(packed))
        out = join_checked(out, side, c, "left", small_bytes=size)
        outputs[f"{c}_class_0"] = F.coalesce(F.col(packed)[0], F.lit(UNKNOWN_SHARE))
        outputs[f"{c}_class_1"] = F.coalesce(F.col(packed)[1], F.lit(UNKNOWN_SHARE))
    return out, outputs


def target_encode(rows: DataFrame, lookup: DataFrame, code_columns: Sequence[str]) -> DataFrame:
    """Add ``<col>_class_0`` / ``<col>_class_1`` for each code column (0.5 when unknown)."""
    out, outputs = target_encode_packed(rows, lookup, code_columns)
    return out.select(*rows.columns, *[c.alias(n) for n, c in outputs.items()])


def code_cells(claims: DataFrame, code_columns: Sequence[str]) -> DataFrame:
    """One row per non-null code cell: (Provider, code)."""
    stacked = claims.select(
        "Provider",
        F.explode(F.array(*[F.col(c) for c in code_columns])).alias("code"),
    )
    return stacked.where(F.col("code").isNotNull())


def fit_encoding(claims: DataFrame, labels: DataFrame, code_columns: Sequence[str]) -> DataFrame:
    """Lookup ``(code, p0, p1)`` from the code cells of labelled providers' claims.

    ``labels`` has ``Provider`` and ``PotentialFraud`` (``'Yes'`` = fraud).
    No smoothing: ``p1`` is the plain share, ``p0 = 1 - p1``.
    """
    per_pair = code_cells(claims, code_columns).groupBy("Provider", "code").agg(F.count(F.lit(1)).alias("n"))
    fraud = labels.select("Provider", (F.col("PotentialFraud") == F.lit("Yes")).alias("fraud"))
    labelled = join_checked(per_pair, fraud, "Provider", "inner")
    shares = labelled.groupBy("code").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("fraud"), F.col("n")).otherwise(F.lit(0))).alias("n_fraud"),
    )
    p1 = (F.col("n_fraud") / F.col("n")).cast("double")
    return shares.select("code", (F.lit(1.0) - p1).alias("p0"), p1.alias("p1"))

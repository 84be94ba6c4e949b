"""Preparation of the claim table: stack, attach members, complete providers.

The prepared table has one row per claim row and member row that share a
``BeneID``, plus one empty row per listed provider that has no claim rows.
Every step is narrow except the member join, whose broadcast side is
size-checked, and the provider completion, which shuffles only distinct
provider ids and never the claim rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.columns import (
    chronic_flag,
    death_flag,
    lenient_date,
    plain_procedure_code,
    renal_flag,
    stay_length,
    strict_date,
)
from claimscope.operators.joins import join_checked
from claimscope.sources.schemas import CHRONIC_CONDITIONS, CLAIM_COLUMNS, PROCEDURE_POSITIONS

Stage = Callable[[DataFrame, str], DataFrame]

# Unique id of a prepared row: claim rows count up from 0, claimless-provider rows down from -1.
# The values are fixed once a stage writes them; recomputed lineage may number rows differently.
ROW_ID = "row_id"


def _no_stage(df: DataFrame, name: str) -> DataFrame:
    return df


def stack_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """All inpatient rows (``Admitted`` 1) and outpatient rows (0), matched by name.

    Columns absent from one side are null there; every row stays, repeats too.
    """
    ip = inpatient.withColumn("Admitted", F.lit(1))
    op = outpatient.withColumn("Admitted", F.lit(0))
    stacked = ip.unionByName(op, allowMissingColumns=True)
    return stacked.select(*CLAIM_COLUMNS, "Admitted")


def type_claims(claims: DataFrame) -> DataFrame:
    """Dates parsed, procedure codes in plain form, stay length added.

    Service dates (``ClaimStartDt``, ``ClaimEndDt``) that are not valid dates
    become null and set ``bad_service_date``; a malformed stay date
    (``AdmissionDt``, ``DischargeDt``) stops the job.
    """
    start = lenient_date(F.col("ClaimStartDt"))
    end = lenient_date(F.col("ClaimEndDt"))
    admission = strict_date(F.col("AdmissionDt"), "AdmissionDt")
    discharge = strict_date(F.col("DischargeDt"), "DischargeDt")
    return claims.withColumns(
        {
            "ClaimStartDt": start,
            "ClaimEndDt": end,
            "bad_service_date": start.isNull() | end.isNull(),
            "AdmissionDt": admission,
            "DischargeDt": discharge,
            **{c: plain_procedure_code(F.col(c)) for c in PROCEDURE_POSITIONS},
        }
    ).withColumn("AdmitForDays", stay_length(F.col("AdmissionDt"), F.col("DischargeDt")))


def recode_members(members: DataFrame) -> DataFrame:
    """Chronic flags 2 -> 0, renal flag to an integer, ``WhetherDead`` from ``DOD``."""
    return members.withColumns(
        {
            **{c: chronic_flag(F.col(c)) for c in CHRONIC_CONDITIONS},
            "RenalDiseaseIndicator": renal_flag(F.col("RenalDiseaseIndicator")),
            "WhetherDead": death_flag(F.col("DOD")),
        }
    )


def attach_members(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join on ``BeneID``: unknown members drop the claim, repeated members repeat it."""
    return join_checked(claims, members, "BeneID", "inner")


def claim_providers(claim_rows: DataFrame) -> DataFrame:
    """Distinct non-null providers of the claim rows (map-side de-duplicated before the shuffle)."""
    return claim_rows.select("Provider").where(F.col("Provider").isNotNull()).distinct()


def claimless_provider_rows(claim_rows: DataFrame, providers: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per listed provider without claim rows, only ``Provider`` set.

    Equal to the extra rows of a full outer join of the claim rows with the
    provider list on ``Provider`` (null never matches).  Only the distinct
    claim providers are shuffled, after map-side de-duplication, so a provider
    holding a large share of the claims puts no load on one task.  ``seen``
    may give those distinct providers already computed (see
    :func:`claim_providers`).
    """
    if seen is None:
        seen = claim_providers(claim_rows)
    listed = providers.select("Provider").where(F.col("Provider").isNotNull())
    missing = join_checked(listed, seen, "Provider", "left_anti")
    fields = claim_rows.schema.fields
    rows = missing.select(
        *[
            F.col("Provider") if f.name == "Provider" else F.lit(None).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )
    if "WhetherDead" not in claim_rows.columns:
        return rows
    return rows.withColumn("WhetherDead", F.lit(0).cast(claim_rows.schema["WhetherDead"].dataType))


def prepare_claims(
    inpatient: DataFrame,
    outpatient: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    stage: Stage = _no_stage,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The prepared claim table, before group features and encodings.

    ``stage(df, name)`` may write an intermediate table and return it read
    back; the member-joined rows are used twice (as rows and for the provider
    completion), so a job passes a stage that materialises them.  Every row
    gets a unique ``row_id``, stable once staged.  ``columns`` keeps only
    those columns (plus ``row_id``); the projection reaches below the member
    join, so unused columns are neither shuffled nor written.
    """
    claims = type_claims(stack_claims(inpatient, outpatient))
    joined = attach_members(claims, recode_members(members))
    if columns is not None:
        joined = joined.select(*dict.fromkeys(columns))
    claim_rows = stage(joined.withColumn(ROW_ID, F.monotonically_increasing_id()), "claim_rows")
    # Written once: the size check and the anti join both read it.
    seen = stage(claim_providers(claim_rows), "claim_providers")
    empty = claimless_provider_rows(claim_rows, providers, seen)
    empty = stage(empty.withColumn(ROW_ID, F.lit(-1) - F.monotonically_increasing_id()), "claimless_providers")
    return claim_rows.unionByName(empty)

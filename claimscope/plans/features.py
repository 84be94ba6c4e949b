"""The feature job: raw inputs to the stored claim feature table.

Stages, each a Spark job over DataFrames:

1. read the inputs with fixed schemas; stack the claim sources; parse dates;
2. attach members, then complete the provider list (``claim_rows`` and the
   claimless-provider rows are written once, since both are read again);
3. group means (one grouping-set aggregate, joined back, the families too large to
   broadcast first, while rows are narrowest) and claim counts (ids dealt by
   provider, and counted there for all keys at once);
4. target encodings from the two fixed-size lookups (broadcast joins);
5. projection to ``Provider``, ``ClaimID`` and the 208 features, nulls as 0;
6. the feature table is stored, keyed by a fingerprint of the inputs.

A later run over the same inputs reads the stored table instead of
rebuilding it; a store from other inputs, or a write that did not finish, is
never used.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.encoding import DIAGNOSIS_CODE_COLUMNS, PROCEDURE_CODE_COLUMNS, target_encode_packed
from claimscope.operators.group_features import (
    MEAN_KEYS,
    MEAN_MEASURES,
    SET_COLUMN,
    FamilyPart,
    count_aggregate,
    family_parts,
    join_parts,
    mean_aggregate,
)
from claimscope.operators.matrix import BASE_FEATURES, FEATURE_COLUMNS, ID_COLUMNS, feature_table, scaling_stats
from claimscope.operators.prepare import ROW_ID, prepare_claims
from claimscope.operators.provider_counts import provider_counts
from claimscope.sources.store import KeyedStore, RunFolder, fingerprint
from claimscope.sources.tables import ClaimInputs, ClaimTables

log = logging.getLogger(__name__)

FEATURE_INPUTS = (
    "inpatient_claims",
    "outpatient_claims",
    "beneficiaries",
    "provider_list",
    "diagnosis_encoding",
    "procedure_encoding",
)

# The tables of code lookups: diagnosis codes first, then procedure codes.
CODE_LOOKUPS = ("diagnosis_encoding", "procedure_encoding")

# Names under which a run writes the group values behind the features.
GROUP_MEANS = "group_means"
GROUP_COUNTS = "group_counts"

# Part of the store key: a change of feature logic must not reuse old tables.
FEATURE_VERSION = "claim-features-1"


def report_bad_service_dates(typed_claims: DataFrame) -> int:
    """Log and return the number of rows whose service dates did not parse (null flags count as no)."""
    n = typed_claims.where(F.col("bad_service_date")).count()
    log.warning("claim rows with a service date that is not a valid yyyy-MM-dd date: %d", n)
    return n


# Prepared columns the feature job reads: ids, group keys, code columns, measures and base features.
FEATURE_SOURCE_COLUMNS = list(
    dict.fromkeys(
        [
            *ID_COLUMNS,
            *MEAN_KEYS,
            *DIAGNOSIS_CODE_COLUMNS,
            *PROCEDURE_CODE_COLUMNS,
            *MEAN_MEASURES,
            *BASE_FEATURES,
            "bad_service_date",
        ]
    )
)


def prepared_claims(
    spark: SparkSession, inputs: ClaimInputs | ClaimTables, run: RunFolder | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The prepared claim table; with ``run``, its reused parts are written once.

    ``columns`` limits the prepared columns (``row_id`` is always kept).
    """
    stage = (lambda df, name: run.materialize(df, name)) if run is not None else (lambda df, name: df)
    return prepare_claims(
        inputs.read(spark, "inpatient_claims"),
        inputs.read(spark, "outpatient_claims"),
        inputs.read(spark, "beneficiaries"),
        inputs.read(spark, "provider_list"),
        stage=stage,
        columns=columns,
    )


def feature_rows(
    spark: SparkSession,
    inputs: ClaimInputs | ClaimTables,
    run: RunFolder,
    carried: Sequence[str] = (),
    keep_counts: bool = False,
) -> tuple[DataFrame, dict[str, Column]]:
    """Prepared claims joined to every group feature and encoding.

    Returns the joined rows and the expression of each derived feature; the
    features stay packed (one struct per group or code column) until the
    final projection.  ``carried`` names prepared columns that stay beside them.
    With ``keep_counts`` the counts of all groups are written to ``run`` as well.
    """
    prepared = prepared_claims(spark, inputs, run, [*FEATURE_SOURCE_COLUMNS, *carried])
    # Counted on the written stage table: one column read, no second scan of the raw claims.
    report_bad_service_dates(prepared)
    means, mean_families = mean_aggregate(prepared)
    parts = family_parts(means, mean_families, run.materialize, GROUP_MEANS)
    if keep_counts:
        run.materialize(count_aggregate(prepared)[0], GROUP_COUNTS, partition_by=[SET_COLUMN])
    counts, count_sources = provider_counts(prepared, ROW_ID, run.materialize)
    # The prepared rows are staged, so their row ids are fixed and large families join skinny rows.
    lookups = (inputs.read(spark, name) for name in CODE_LOOKUPS)
    rows, sources = join_group_values(prepared, parts, *lookups, carried=carried, row_id=ROW_ID, row_values=counts)
    return rows, sources | count_sources


def join_group_values(
    prepared: DataFrame,
    parts: Sequence[FamilyPart],
    diagnosis_lookup: DataFrame,
    procedure_lookup: DataFrame,
    carried: Sequence[str] = (),
    row_id: str | None = None,
    row_values: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, Column]]:
    """Prepared rows joined to group values and code lookups, and the expression of each feature.

    ``row_id`` may name a column with fixed, unique values (see :func:`join_parts`);
    ``row_values`` then holds more values of every row, by that column.
    """
    keys = [c for c in [*MEAN_KEYS, *DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS] if c not in ID_COLUMNS]
    # Base features travel as one array column: narrow rows keep the join chain in generated code.
    base = F.array(*[F.col(c).cast("double") for c in BASE_FEATURES]).alias("base__features")
    sources: dict[str, Column] = {c: F.col("base__features")[i] for i, c in enumerate(BASE_FEATURES)}
    own_ids = [row_id] if row_id else []
    narrow = prepared.select(*own_ids, *ID_COLUMNS, *dict.fromkeys([*keys, *carried]), base)
    rows, more = join_parts(narrow, parts, row_id=row_id, row_values=row_values)
    sources.update(more)
    for lookup, columns in ((diagnosis_lookup, DIAGNOSIS_CODE_COLUMNS), (procedure_lookup, PROCEDURE_CODE_COLUMNS)):
        rows, more = target_encode_packed(rows, lookup, columns)
        sources.update(more)
    return rows, sources


def build_feature_table(
    spark: SparkSession,
    inputs: ClaimInputs | ClaimTables,
    run: RunFolder | None = None,
    carried: Sequence[str] = (),
    keep_counts: bool = False,
) -> DataFrame:
    """The claim feature table (ids, ``carried`` columns and 208 features), computed, not stored.

    The means behind the features are written to ``run`` as ``GROUP_MEANS``, and
    with ``keep_counts`` the counts as ``GROUP_COUNTS``, for claims that arrive later.
    """
    rows, sources = feature_rows(spark, inputs, run or RunFolder(spark), carried, keep_counts)
    return feature_table(rows, FEATURE_COLUMNS, sources, [*ID_COLUMNS, *carried])


def feature_key(spark: SparkSession, inputs: ClaimInputs) -> str:
    return fingerprint(spark, {n: inputs.path_of(n) for n in FEATURE_INPUTS}, FEATURE_VERSION, inputs.fmt)


def stored_features_path(spark: SparkSession, inputs: ClaimInputs, reuse: bool = True) -> str:
    """Where the feature table of these inputs is stored, built and stored first when needed.

    With ``reuse`` a finished table stored for the same inputs is kept; without
    it (a cold run) the table is always rebuilt and stored as a new attempt.
    """
    store = KeyedStore(spark, "features")
    key = feature_key(spark, inputs)
    found = store.complete_attempt(key) if reuse else None
    if found is not None:
        log.info("reusing stored feature table %s", found)
        return found
    path = store.new_attempt(key)
    build_feature_table(spark, inputs).write.mode("errorifexists").parquet(path)
    return path


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ID_COLUMNS, *FEATURE_COLUMNS)


def stored_feature_table(spark: SparkSession, inputs: ClaimInputs, reuse: bool = True) -> DataFrame:
    """The feature table from the store (see :func:`stored_features_path`)."""
    return read_features(spark, stored_features_path(spark, inputs, reuse))


def write_scaling(spark: SparkSession, stats: Sequence[tuple[float, float]], path: str) -> None:
    """Write mean and scale of every feature, in feature order."""
    rows = [(i, name, *s) for i, (name, s) in enumerate(zip(FEATURE_COLUMNS, stats, strict=True))]
    table = spark.createDataFrame(rows, "place int, feature string, mean double, scale double")
    table.coalesce(1).write.mode("errorifexists").parquet(path)


def read_scaling(spark: SparkSession, path: str) -> list[tuple[float, float]]:
    rows = sorted(spark.read.parquet(path).select("place", "feature", "mean", "scale").collect())
    if [r["feature"] for r in rows] != FEATURE_COLUMNS:
        raise ValueError(f"{path} holds the scaling of other features")
    return [(r["mean"], r["scale"]) for r in rows]


def stored_scaling(spark: SparkSession, features_path: str) -> list[tuple[float, float]]:
    """Mean and scale of the features stored at ``features_path``, computed once and kept in a store of their own."""
    store = KeyedStore(spark, "scaling")
    key = "-".join(features_path.split("/")[-2:])
    found = store.complete_attempt(key)
    if found is None:
        found = store.new_attempt(key)
        write_scaling(spark, scaling_stats(read_features(spark, features_path)), found)
    return read_scaling(spark, found)

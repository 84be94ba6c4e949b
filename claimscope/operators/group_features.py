"""Group features set on every claim row: means per key and claim counts.

``groupby(k)[m].transform(f)`` on a single machine becomes, on Spark, one
aggregate over grouping sets followed by a join back on the keys:

* All keys of a family are aggregated in **one** ``GROUPING SETS`` pass: one
  scan and one shuffle, whatever the number of keys.  Partial (map-side)
  aggregation runs before the shuffle, so a key holding a third of all rows
  costs one partial row per task, not a third of the data in one task.
* The per-key results are joined back to the claim rows.  A result that is
  measured small is broadcast (no shuffle of the claim rows); a large one,
  such as the per-member means, is a sort-merge join that adaptive execution
  splits if a key is skewed.
* A null key, or a null part of a composite key, gives a null feature: the
  equi-join never matches null.

A window over ``Provider`` would do the same in one pass, but would sort the
whole of the busiest provider's rows in one task; the aggregate does not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimscope.operators.joins import ROW_OVERHEAD_BYTES, broadcast_limit
from claimscope.sources.schemas import ANNUAL_AMOUNTS, COVERAGE_MONTHS

Stage = Callable[..., DataFrame]

# Measures averaged per key, in feature order.
MEAN_MEASURES = [
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    *ANNUAL_AMOUNTS,
    *COVERAGE_MONTHS,
    "AdmitForDays",
]

# Keys of the mean family, in feature order.
MEAN_KEYS = [
    "Provider",
    "BeneID",
    "OtherPhysician",
    "OperatingPhysician",
    "AttendingPhysician",
    "DiagnosisGroupCode",
    "ClmAdmitDiagnosisCode",
    "ClmProcedureCode_1",
    "ClmProcedureCode_2",
    "ClmProcedureCode_3",
    "ClmDiagnosisCode_1",
    "ClmDiagnosisCode_2",
    "ClmDiagnosisCode_3",
    "ClmDiagnosisCode_4",
]

# Claim counts per provider and per provider with one more key, in feature order.
COUNT_KEY_SETS = [
    ["Provider"],
    ["Provider", "BeneID"],
    ["Provider", "AttendingPhysician"],
    ["Provider", "OtherPhysician"],
    ["Provider", "OperatingPhysician"],
    *[["Provider", f"ClmProcedureCode_{i}"] for i in range(1, 6)],
    ["Provider", "ClmAdmitDiagnosisCode"],
    *[["Provider", f"ClmDiagnosisCode_{i}"] for i in range(1, 10)],
    ["Provider", "DiagnosisGroupCode"],
]

COUNTED = "ClaimID"
SET_COLUMN = "_set"


def mean_column(key: str, measure: str) -> str:
    return f"{key}_Avg_{measure}"


def count_column(keys: Sequence[str]) -> str:
    return "ClmCount_" + "_".join(keys)


MEAN_COLUMNS = [mean_column(k, m) for k in MEAN_KEYS for m in MEAN_MEASURES]
COUNT_COLUMNS = [count_column(ks) for ks in COUNT_KEY_SETS]


def grouping_set_id(columns: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` of a set: bit per column left out, first column highest."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def _ordered_union(key_sets: Sequence[Sequence[str]]) -> list[str]:
    out: list[str] = []
    for ks in key_sets:
        for k in ks:
            if k not in out:
                out.append(k)
    return out


@dataclass(frozen=True)
class Family:
    """One group feature: the keys it is grouped by and its output columns."""

    keys: tuple[str, ...]
    values: dict[str, str]  # column in the aggregate -> output column name


def grouped_aggregate(rows: DataFrame, key_sets: Sequence[Sequence[str]], aggs: list) -> DataFrame:
    """One ``GROUPING SETS`` aggregate of ``aggs`` over every key set, tagged by set id."""
    columns = _ordered_union(key_sets)
    return rows.groupingSets([list(ks) for ks in key_sets], *columns).agg(F.grouping_id().alias(SET_COLUMN), *aggs)


def mean_families(keys: Sequence[str] = MEAN_KEYS, measures: Sequence[str] = MEAN_MEASURES) -> list[Family]:
    return [Family((k,), {m: mean_column(k, m) for m in measures}) for k in keys]


def count_families(key_sets: Sequence[Sequence[str]] = COUNT_KEY_SETS) -> list[Family]:
    return [Family(tuple(ks), {"_n": count_column(ks)}) for ks in key_sets]


def mean_aggregate(rows: DataFrame, keys: Sequence[str] = MEAN_KEYS, measures: Sequence[str] = MEAN_MEASURES):
    """Per-key means of every measure; returns (aggregate, families)."""
    aggs = [F.avg(F.col(m)).alias(m) for m in measures]
    agg = grouped_aggregate(rows, [[k] for k in keys], aggs)
    return agg, mean_families(keys, measures)


def count_aggregate(rows: DataFrame, key_sets: Sequence[Sequence[str]] = COUNT_KEY_SETS, counted: str = COUNTED):
    """Per-key-set count of non-null ``counted``; returns (aggregate, families)."""
    agg = grouped_aggregate(rows, key_sets, [F.count(F.col(counted)).alias("_n")])
    return agg, count_families(key_sets)


def _set_sizes(agg: DataFrame, key_columns: Sequence[str]) -> dict[int, tuple[int, int]]:
    """Rows and key bytes of each grouping set: one small job over the aggregate."""
    key_bytes = F.lit(0).cast("long")
    for c in key_columns:
        if isinstance(agg.schema[c].dataType, StringType):
            key_bytes = key_bytes + F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).cast("long")
    rows = agg.groupBy(SET_COLUMN).agg(F.count(F.lit(1)).alias("rows"), key_bytes.alias("key_bytes")).collect()
    return {int(r[SET_COLUMN]): (int(r["rows"]), int(r["key_bytes"])) for r in rows}


@dataclass(frozen=True)
class FamilyPart:
    """One family's aggregate rows (its keys plus one packed array) and their measured size."""

    keys: tuple[str, ...]
    rows: DataFrame
    size_bytes: int
    column: str
    outputs: dict[str, Column]


def family_parts(
    agg: DataFrame,
    families: Sequence[Family],
    stage: Stage | None = None,
    name: str = "group_features",
) -> list[FamilyPart]:
    """Each family's rows of ``agg``, keys not null, values packed in one ``array<double>``.

    The aggregate is staged (written once, partitioned by set) so each family
    reads only its own part; one small job measures every part (rows times
    width plus key bytes) for the broadcast decision.
    """
    columns = _ordered_union([f.keys for f in families])
    if stage is not None:
        agg = stage(agg, name, partition_by=[SET_COLUMN])
    sizes = _set_sizes(agg, columns)
    parts = []
    for fam in families:
        sid = grouping_set_id(columns, fam.keys)
        n_rows, key_bytes = sizes.get(sid, (0, 0))
        width = ROW_OVERHEAD_BYTES + 8 * (len(fam.keys) + len(fam.values))
        part = agg.where(F.col(SET_COLUMN) == F.lit(sid))
        for k in fam.keys:
            part = part.where(F.col(k).isNotNull())
        packed = f"{name}__{'__'.join(fam.keys)}"
        part = part.select(*fam.keys, F.array(*[F.col(src).cast("double") for src in fam.values]).alias(packed))
        outputs = {dst: F.col(packed)[i] for i, dst in enumerate(fam.values.values())}
        parts.append(FamilyPart(tuple(fam.keys), part, n_rows * width + key_bytes, packed, outputs))
    return parts


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def left_join_present_keys(rows: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` left-joined to ``side``, shuffling only rows whose keys are all present.

    A row with a null key can match nothing, and in a sort-merge join all such
    rows would hash to one task; they skip the join and get nulls instead.
    ``rows`` is read twice, so it should be a cheap input such as a scan.
    """
    present = _keys_present(keys)
    matched = rows.where(present).join(side, on=list(keys), how="left")
    extra = [f for f in side.schema.fields if f.name not in set(keys)]
    missing = rows.where(~present).select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(missing)


def join_parts(
    rows: DataFrame,
    parts: Sequence[FamilyPart],
    limit: int | None = None,
    row_id: str | None = None,
    row_values: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join every part to ``rows`` on its keys; returns rows and the output expressions.

    A part within the broadcast limit is broadcast and moves no rows.  A larger
    part needs a sort-merge join, which shuffles by the part's keys:

    * with ``row_id`` (a unique column whose values are fixed, such as one
      read from a written table) and two or more large parts, each large part
      joins only ``(row_id, keys)``, and the results join the full rows by
      ``row_id``: these are shuffled once, whatever the number of large parts;
    * otherwise large parts join the full rows, first, while the rows carry
      the fewest feature columns (one large part shuffles the rows once
      either way, and this way needs no gathering).

    ``row_values`` may hold more values of each row, by ``row_id``.

    Rows whose keys are null never enter a sort-merge join: they would all
    hash to one task and can match nothing.  Adaptive execution splits a
    skewed key of a sort-merge join.  Outputs keep the order of ``parts``.
    """
    cap = broadcast_limit(rows.sparkSession) if limit is None else limit

    def fits(part: FamilyPart) -> bool:
        return 0 < cap and part.size_bytes <= cap

    large = [p for p in parts if not fits(p)]
    small = [p for p in parts if fits(p)]
    out = rows
    by_row = [] if row_values is None else [row_values]
    if row_id is not None and len(large) + len(by_row) >= 2:
        for part in large:
            keyed = rows.where(_keys_present(part.keys)).select(row_id, *part.keys)
            by_row.append(keyed.join(part.rows.hint("merge"), on=list(part.keys)).select(row_id, part.column))
        large = []
    for values in by_row:
        out = out.join(values.hint("merge"), on=row_id, how="left")
    for part in large + small:
        if fits(part):
            out = out.join(F.broadcast(part.rows), on=list(part.keys), how="left")
        elif out is rows:
            # The first join reads the input rows, so reading them twice is cheap.
            out = left_join_present_keys(out, part.rows.hint("merge"), part.keys)
        else:
            out = out.join(part.rows.hint("merge"), on=list(part.keys), how="left")
    outputs: dict[str, Column] = {}
    for part in parts:
        outputs.update(part.outputs)
    return out, outputs


def attach_families_packed(
    rows: DataFrame,
    agg: DataFrame,
    families: Sequence[Family],
    stage: Stage | None = None,
    name: str = "group_features",
) -> tuple[DataFrame, dict[str, Column]]:
    """Join each family's aggregate rows back to ``rows`` on its keys (left join).

    Each family arrives as one ``array<double>`` column, so a long chain of
    joins carries one field per family instead of one per value and the rows
    stay narrow enough for whole-stage code generation; the returned mapping
    gives the expression of every output column (as double).
    """
    return join_parts(rows, family_parts(agg, families, stage, name))


def attach_families(
    rows: DataFrame,
    agg: DataFrame,
    families: Sequence[Family],
    stage: Stage | None = None,
    name: str = "group_features",
) -> DataFrame:
    """As :func:`attach_families_packed`, with every output as a plain column of its own type."""
    out, outputs = attach_families_packed(rows, agg, families, stage, name)
    types = {dst: agg.schema[src].dataType for fam in families for src, dst in fam.values.items()}
    return out.select(*rows.columns, *[c.cast(types[n]).alias(n) for n, c in outputs.items()])


def add_group_means(rows: DataFrame, stage: Stage | None = None, keys=MEAN_KEYS, measures=MEAN_MEASURES) -> DataFrame:
    """``<key>_Avg_<measure>`` for every key and measure, on every row."""
    agg, fams = mean_aggregate(rows, keys, measures)
    return attach_families(rows, agg, fams, stage, "group_means")


def add_group_counts(rows: DataFrame, stage: Stage | None = None, key_sets=COUNT_KEY_SETS) -> DataFrame:
    """``ClmCount_<keys>`` for every key set, on every row."""
    agg, fams = count_aggregate(rows, key_sets)
    return attach_families(rows, agg, fams, stage, "group_counts")

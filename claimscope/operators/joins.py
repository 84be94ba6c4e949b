"""Joins whose broadcast side has a measured size bound.

A side is broadcast only when a measured estimate of its in-memory size is
within the limit (by default the session's
``spark.sql.autoBroadcastJoinThreshold``).  Beyond it the join is a
sort-merge join, which adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType

# Bytes per row beyond the values: row header and hash-table entry.
ROW_OVERHEAD_BYTES = 24


# Suffixes of Spark's byte-size settings ("10MB", "10485760b", "1g").
_SIZE_UNITS = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40, "p": 1 << 50}


def parse_bytes(text: str) -> int:
    """A Spark byte-size setting in bytes; a bare number is bytes."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    unit = m.group(2).lower().rstrip("b") or "b"
    if unit not in _SIZE_UNITS:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * _SIZE_UNITS[unit]


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; -1 disables broadcasting."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))


def _is_variable(dtype) -> bool:
    return isinstance(dtype, (StringType, BinaryType))


def fixed_row_bytes(df: DataFrame) -> int:
    """Bytes per row for the fixed-width columns, plus 8 per variable-width slot."""
    total = ROW_OVERHEAD_BYTES
    for f in df.schema.fields:
        total += 1 if isinstance(f.dataType, BooleanType) else 8
    return total


def size_terms(df: DataFrame) -> list:
    """Aggregate expressions giving (rows, variable bytes) of ``df``."""
    variable = [f.name for f in df.schema.fields if _is_variable(f.dataType)]
    var_bytes = F.lit(0).cast("long")
    for c in variable:
        var_bytes = var_bytes + F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).cast("long")
    return [F.count(F.lit(1)).alias("_rows"), var_bytes.alias("_var_bytes")]


def measure_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of ``df``: one aggregate job over it."""
    row = df.agg(*size_terms(df)).first()
    return int(row["_rows"]) * fixed_row_bytes(df) + int(row["_var_bytes"])


def rows_exceed(df: DataFrame, n: int) -> bool:
    """True when ``df`` has more than ``n`` rows.

    Each task stops after ``n + 1`` rows, so proving a large side large costs a
    bounded read, not a scan of all of it.
    """
    return df.limit(n + 1).count() > n


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str,
    small_bytes: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it is measured small.

    ``small_bytes`` may carry a measurement made earlier; otherwise ``small``
    is measured here, unless it has more rows than fit under the limit at its
    fixed per-row width, which a bounded read proves without a full scan.  ``how`` must keep ``big`` as the
    streamed side (inner, left, left_semi, left_anti).
    """
    spark = big.sparkSession
    cap = broadcast_limit(spark) if limit is None else limit
    if cap > 0 and (small_bytes is not None or not rows_exceed(small, cap // fixed_row_bytes(small))):
        size = measure_bytes(small) if small_bytes is None else small_bytes
        if size <= cap:
            return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small.hint("merge"), on=on, how=how)

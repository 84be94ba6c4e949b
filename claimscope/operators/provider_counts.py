"""Claim counts per provider, and per provider and one more key, for every row at once.

The counts of one provider need that provider's rows only.  So the ids are dealt by
provider, once for all keys, and each task counts whole providers; joining a table of
counts back for each key would move every row once a key.  A provider with very many
rows is never dealt to one task: its rows take the aggregates and joins of
:mod:`claimscope.operators.group_features`, which divide a key among tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.group_features import (
    COUNT_COLUMNS,
    COUNT_KEY_SETS,
    COUNTED,
    count_aggregate,
    family_parts,
    join_parts,
)

PROVIDER_COUNTS = "provider_counts"

# Providers with more rows than this are counted by aggregates and joins.
BUSY_ROWS = 100_000
# Rows that are counted together, on average: whole providers.
ROWS_AT_ONCE = 20_000

# The second key of each count, none for the count of the provider itself.
_MORE_KEYS = [keys[1] if len(keys) == 2 else None for keys in COUNT_KEY_SETS]
_COUNTED = "_counted"


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each value, the same for equal values; -1 for null."""
    codes = column.dictionary_encode()  # one dictionary for all chunks
    return np.concatenate([c.indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in codes.chunks]).astype("int64")


def count_providers(rows: pa.Table) -> pa.Table:
    """The first column of ``rows`` and the counts of each row, in the order of ``COUNT_COLUMNS``."""
    counted = rows[_COUNTED].to_numpy().astype("float64")
    provider = _codes(rows["Provider"])
    counts = np.empty((len(provider), len(_MORE_KEYS)), "int64")
    missing = np.empty(counts.shape, "bool")
    for i, key in enumerate(_MORE_KEYS):
        own = _codes(rows[key]) if key else np.zeros_like(provider)
        _, group = np.unique(provider * (own.max(initial=0) + 2) + own + 1, return_inverse=True)
        counts[:, i] = np.bincount(group, weights=counted)[group]
        missing[:, i] = (provider < 0) | (own < 0)
    ends = np.arange(len(provider) + 1, dtype="int32") * len(_MORE_KEYS)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.ravel(), mask=missing.ravel()))
    return pa.table([rows.column(0), lists], [rows.column_names[0], PROVIDER_COUNTS])


def provider_counts(
    rows: DataFrame, row_id: str, stage: Callable[..., DataFrame], busy_rows: int = BUSY_ROWS
) -> tuple[DataFrame, dict[str, Column]]:
    """``row_id`` and all counts of every row as one array, and the expression of each count.

    ``rows`` is read more than once, so it should be a written table.  A count
    is null where one of its keys is.
    """
    ids = rows.select(row_id, "Provider", *[k for k in _MORE_KEYS if k], COUNTED)
    sizes = ids.filter("Provider IS NOT NULL").groupBy("Provider").agg(F.count(F.lit(1)).alias("n"))
    busy = stage(sizes.filter(F.col("n") > busy_rows).select("Provider"), "busy_providers")
    outputs = {name: F.col(PROVIDER_COUNTS)[i] for i, name in enumerate(COUNT_COLUMNS)}

    any_busy = not busy.isEmpty()
    others = ids.join(F.broadcast(busy), "Provider", "left_anti") if any_busy else ids
    # Rows without a provider have no counts and may go anywhere.
    dealt = F.hash("Provider", F.when(F.col("Provider").isNull(), F.col(row_id)))
    dealt = F.pmod(dealt, F.lit(rows.count() // ROWS_AT_ONCE + 1))
    narrow = others.select(row_id, "Provider", *[k for k in _MORE_KEYS if k], F.col(COUNTED).isNotNull().alias(_COUNTED))
    schema = f"{row_id} bigint, {PROVIDER_COUNTS} array<bigint>"
    counted = narrow.groupBy(dealt.alias("_dealt")).applyInArrow(count_providers, schema)
    if any_busy:
        own = ids.join(F.broadcast(busy), "Provider", "left_semi")
        parts = family_parts(*count_aggregate(own), stage, "busy_counts")
        found, values = join_parts(own.drop(COUNTED), parts, row_id=row_id)
        packed = F.array(*[values[name].cast("bigint") for name in COUNT_COLUMNS])
        counted = counted.unionByName(found.select(row_id, packed.alias(PROVIDER_COUNTS)))
    return counted, outputs

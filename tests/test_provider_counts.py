"""Claim counts per provider and one more key, against plain counting."""

from collections import Counter

import pytest

from claimscope.operators.group_features import COUNT_COLUMNS, COUNT_KEY_SETS, COUNTED
from claimscope.operators.prepare import ROW_ID
from claimscope.operators.provider_counts import provider_counts
from claimscope.sources.store import RunFolder

KEYS = [keys[1] for keys in COUNT_KEY_SETS if len(keys) == 2]


def made_up_rows() -> list[dict]:
    """Rows with a busy provider, providers and codes that are missing, and claims without an id."""
    rows = []
    for i in range(60):
        provider = None if i % 11 == 0 else "busy" if i % 2 else f"P{i % 5}"
        codes = {k: None if (i + n) % 7 == 0 else f"{(i * n) % 4}" for n, k in enumerate(KEYS)}
        rows.append({ROW_ID: i, "Provider": provider, COUNTED: None if i % 13 == 0 else f"C{i}", **codes})
    return rows


@pytest.mark.parametrize("busy_rows", [10, 1000])
def test_counts_are_those_of_plain_counting(spark, busy_rows):
    rows = made_up_rows()
    schema = f"{ROW_ID} long, Provider string, {COUNTED} string, " + ", ".join(f"{k} string" for k in KEYS)
    table = spark.createDataFrame([tuple(r[c] for c in (ROW_ID, "Provider", COUNTED, *KEYS)) for r in rows], schema)
    found, outputs = provider_counts(table, ROW_ID, RunFolder(spark).materialize, busy_rows)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert ("busy_counts" in plan) == (busy_rows == 10)  # busy providers are not dealt to one task

    got = {r[ROW_ID]: tuple(r)[1:] for r in found.select(ROW_ID, *[outputs[c].alias(c) for c in COUNT_COLUMNS]).collect()}
    counts = [Counter(tuple(r[k] for k in keys) for r in rows if r[COUNTED]) for keys in COUNT_KEY_SETS]
    for r in rows:
        of = [tuple(r[k] for k in keys) for keys in COUNT_KEY_SETS]
        assert got[r[ROW_ID]] == tuple(None if None in key else n[key] for key, n in zip(of, counts, strict=True))

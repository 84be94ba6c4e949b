"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest

from claimscope.llm import near_duplicates as near
from claimscope.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates

DOCS = "doc_id long, text string, text_sha256 string"


def test_exact_duplicates_equal_the_sql(spark):
    texts = ["a b", "a  b", "", None, "é", "a b", "A b", "x" * 50_000, "x" * 50_000 + "y", "a b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCS).toPandas()  # DuckDB reads it by its name
    want = duckdb.sql(EXACT_DUPLICATES_SQL).fetchall()
    got = exact_duplicates(spark.createDataFrame(rows, DOCS), keep="largest").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    smallest = {r["doc_id"]: r["keep_id"] for r in exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert smallest[9] == 0 and smallest[3] == 2


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == 0
    assert near.near_duplicates(none).count() == 0


def _components(texts: dict[int, str | None], words: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            a, b = sets[i], sets[j]
            if a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def _altered_copies() -> dict[int, str | None]:
    """Made-up texts: groups of altered copies, some of which are linked only through others."""
    pick = random.Random(5)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One TWO", 5: "one"}
    for base in range(6):
        words = [f"w{pick.randrange(400)}" for _ in range(120)]
        for _ in range(12):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(120)] = f"x{pick.randrange(10**6)}"
            out[len(out)] = " ".join(copy)
    return out


@pytest.mark.parametrize("most", [2048, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, most):
    # With few texts allowed in a region, all groups take the way of dense regions.
    monkeypatch.setattr(near, "MOST_IN_REGION", most)
    texts = _altered_copies()
    docs = spark.createDataFrame([(i, t, "") for i, t in texts.items()], DOCS)
    got = {r["doc_id"]: r for r in near.near_duplicates(docs, words=4).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == _components(texts, 4)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_near_duplicates_of_rows_without_an_id(spark):
    texts = _altered_copies()
    want = _components(texts, 4)
    # The first rows of the groups lose their ids, the last group loses all.
    nameless = {i for i in texts if i >= 6 and ((i - 6) % 12 < 4 or i >= 66)}
    first = {}
    for i, (_, component) in want.items():
        if i not in nameless:
            first[component] = min(i, first.get(component, i))
    rows = [(None if i in nameless else i, t, str(i)) for i, t in texts.items()]
    rows += [(None, texts[10], "10"), (None, texts[70], "70")]
    found = near.near_duplicates(spark.createDataFrame(rows, DOCS), words=4).collect()
    keys = [(i, *want[int(origin)]) for i, _, origin in rows]
    keys = [(i, n, first.get(component), i == first.get(component)) for i, n, component in keys]
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(keys, key=order)


def test_near_duplicates_that_share_half(spark):
    # Texts 2i and 2i + 1 share 42 of 78 words.
    texts = [" ".join(f"w{i}x{k}" for k in range(a, a + 60)) for i in range(60) for a in (0, 18)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = near.near_duplicates(docs, words=1, percent=50).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(120)}
    assert near.prefix_depths(80) == near.DEPTHS
    with pytest.raises(ValueError, match="20 percent"):
        near.near_duplicates(docs, percent=20)


def test_sets_linked_through_others():
    numbers = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 20, 10, 500)]
    assert near.link_sets(numbers, 80).tolist() == [0, 0, 0, 3]
    assert near.link_sets(numbers[:2], 80).tolist() == [0, 1]

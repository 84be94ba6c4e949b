"""Stored features are reused only for the same inputs; the saved model reloads exactly."""

from __future__ import annotations

import os
import posixpath

import pytest
from claimscope.plans.features import feature_key, stored_feature_table
from claimscope.sources.store import KeyedStore, fingerprint
from claimscope.sources.tables import ClaimInputs
from tests.fixtures import write_batch


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)  # providers without claims have no ClaimID


def test_fingerprint_follows_the_inputs(spark, tmp_path):
    a = write_batch(spark, str(tmp_path / "a"))
    b = write_batch(spark, str(tmp_path / "b"), renal_b2="0")
    ia, ib = ClaimInputs.in_folder(a), ClaimInputs.in_folder(b)
    assert feature_key(spark, ia) == feature_key(spark, ia)
    assert feature_key(spark, ia) != feature_key(spark, ib)
    table = {"x": ia.inpatient}
    assert fingerprint(spark, table, "one") != fingerprint(spark, table, "two")


def test_fingerprint_follows_values_not_file_names(spark, tmp_path):
    def key(name, rows):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, "a string, b long").coalesce(1).write.parquet(path)
        return fingerprint(spark, {"x": path}, "")

    first = key("first", [("u", 1), ("v", 2)])
    assert key("same_rows", [("v", 2), ("u", 1)]) == first
    assert key("other_value", [("u", 1), ("v", 3)]) != first
    assert key("repeated_row", [("u", 1), ("v", 2), ("v", 2)]) != first


def test_unfinished_store_is_not_reused(spark, tmp_path):
    folder = write_batch(spark, str(tmp_path))
    inputs = ClaimInputs.in_folder(folder)
    store = KeyedStore(spark, "features")
    key = feature_key(spark, inputs)
    # A stopped write leaves files but no _SUCCESS marker.
    partial = store.new_attempt(key)
    spark.range(3).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    assert store.complete_attempt(key) is None
    rows = stored_feature_table(spark, inputs, reuse=True)
    assert rows.count() == 6
    assert store.complete_attempt(key) is not None

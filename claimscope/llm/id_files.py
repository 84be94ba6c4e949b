"""Token ids in files of packed 64-bit words, in document order.

The files are Parquet tables, so any store that Spark reaches can hold them and
a lost executor's work is redone.  Each row is a block of whole documents that
can be decoded alone:

``shard``, ``block``   place of the block: shards in id order, blocks in order within one
``start``              ids of the shard before the block
``doc_ids``, ``sizes`` the documents of the block and how many ids each has
``words``              the ids, packed as described below (little-endian)

Each 64-bit word holds a selector in its top 4 bits and, below, as many ids as
fit at one width: up to 60 ids of 1 bit, down to a single one of 60 bits.  A
value of more than 60 bits follows an escape word as a word of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.token_ids import encoder
from claimscope.operators.joins import join_checked

# Ids to a block; a block ends with the document that reaches this.
BLOCK_IDS = 1 << 17

# Values in a word by selector; selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, *(60 // COUNTS[1:])])
_SELECTOR_SHIFT = np.uint64(60)

_BLOCKS = "shard int, block long, start long, doc_ids array<long>, sizes array<int>, words binary"
_DECODED = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"


def pack_ids(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers into 64-bit words, each word as full as its values allow."""
    values = values.astype(np.uint64)
    n = len(values)
    # The last word may have room left: zeros fill it, and the reader knows how many values there are.
    padded = np.concatenate([values, np.zeros(COUNTS[1], np.uint64)])
    selector = np.zeros(n, dtype=np.int8)
    for s in range(len(COUNTS) - 1, 0, -1):
        wide = np.concatenate([[0], np.cumsum(padded >> np.uint64(WIDTHS[s]) != 0, dtype=np.int32)])
        selector[wide[COUNTS[s] : COUNTS[s] + n] == wide[:n]] = s
        if not (selector == s).any():
            break  # no run of this many values is narrow enough, so no longer one is either
    steps = np.maximum(COUNTS, 1)[selector].tolist()
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at += steps[at]
    begins = np.array(begins, dtype=np.int64)
    chosen = selector[begins].astype(np.int64)
    words = chosen.astype(np.uint64) << _SELECTOR_SHIFT
    for s in np.unique(chosen[chosen > 0]):
        rows = np.flatnonzero(chosen == s)
        parts = padded[begins[rows, None] + np.arange(COUNTS[s])]
        words[rows] |= np.bitwise_or.reduce(parts << (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64), axis=1)
    escapes = np.flatnonzero(chosen == 0)
    return np.insert(words, escapes + 1, values[begins[escapes]])


def unpack_ids(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_ids`` packed."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    if not selectors.all():
        for at in np.flatnonzero(selectors == 0):
            # A raw word may look like an escape; the word before it tells.
            if not raw[at]:
                raw[at + 1] = True
    counts = np.where(raw, 1, COUNTS[np.minimum(selectors, len(COUNTS) - 1)])
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    starts = ends - counts
    out[starts[raw]] = words[raw]
    for s in np.unique(selectors[(selectors > 0) & ~raw]):
        rows = np.flatnonzero((selectors == s) & ~raw)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        out[starts[rows, None] + np.arange(COUNTS[s])] = (words[rows, None] >> shifts) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return out[:n]


def _blocks(vocabulary: str, end_id: int):
    """Task function: rows (doc_id, text) in id order to blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, start = TaskContext.get().partitionId(), 0, 0
        held_ids, held_docs, held_sizes = [], [], []

        def emit() -> pa.RecordBatch:
            words = pack_ids(np.concatenate(held_ids))
            return pa.record_batch(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([block], pa.int64()),
                    pa.array([start], pa.int64()),
                    pa.ListArray.from_arrays([0, sum(map(len, held_docs))], pa.concat_arrays(held_docs)),
                    pa.array([np.concatenate(held_sizes)], pa.list_(pa.int32())),
                    pa.array([words.tobytes()], pa.binary()),
                ],
                names=["shard", "block", "start", "doc_ids", "sizes", "words"],
            )

        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, offsets in encoder(vocabulary).encode_slices(batch.column(1)):
                # The end id follows the ids of each document.
                with_end = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                ends = np.cumsum(sizes)
                a = 0
                while a < len(sizes):
                    have = sum(map(len, held_ids))
                    before = ends[a - 1] if a else 0
                    b = min(len(sizes), int(np.searchsorted(ends, before + max(1, BLOCK_IDS - have))) + 1)
                    held_ids.append(with_end[before : ends[b - 1]])
                    held_docs.append(doc_ids.slice(first + a, b - a))
                    held_sizes.append(sizes[a:b])
                    if have + len(held_ids[-1]) >= BLOCK_IDS:
                        yield emit()
                        block, start = block + 1, start + have + len(held_ids[-1])
                        held_ids, held_docs, held_sizes = [], [], []
                    a = b
        if held_ids:
            yield emit()

    return run


def write_id_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the texts and write their ids to ``path`` in ascending order of the document ids.

    Each document ends with ``end_id``; a null or empty text has that id only.
    Repeated rows are written each time they occur.  Ids must be integers; rows
    without one come first.  Other columns are ignored.  An empty table gives files without blocks.
    """
    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    ordered = ordered.repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(_blocks(vocabulary, end_id), _BLOCKS).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = batch.column("sizes")[row].values.to_numpy()
            words = np.frombuffer(batch.column("words")[row].as_buffer(), dtype="<u8")
            ends = np.cumsum(sizes, dtype=np.int64)
            ids = unpack_ids(words, int(ends[-1])).astype("<u4")
            crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            starts = batch.column("start")[row].as_py() + ends - sizes
            shard = np.full(len(sizes), batch.column("shard")[row].as_py(), np.int32)
            columns = [shard, batch.column("doc_ids")[row].values, starts, sizes.astype(np.int64), np.array(crc, np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode files of ``write_id_files``: doc_id, start, n_tokens, ids_crc32 of every document.

    ``start`` counts the ids of all documents before it in the files;
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = blocks.groupBy("shard").agg(F.sum(total).alias("_ids"))  # one row per file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_shard_start"))
    start = (F.col("_shard_start") + F.col("start")).alias("start")
    documents = blocks.mapInArrow(_decoded, _DECODED)
    return join_checked(documents, shards, "shard", "inner").select("doc_id", start, "n_tokens", "ids_crc32")

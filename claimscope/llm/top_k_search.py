"""Exact top-k search by inner product over sorted lists, without random access.

Each dimension of a block of vectors is a list of (vector, component) in order
of the component.  A query reads the lists from their best ends in steps.  What
it has read of a vector, plus the best that unread components can still add,
bounds the vector's score from above; plus the least they can add, from below.
Reading stops when no vector outside the best k can reach them, or when it
excludes too little to be worth it, as with vectors that spread evenly over many
dimensions.  The scores of all vectors still in question are then completed in
one matrix product.

Queries meet vectors in blocks.  A task remembers how good the k-th best vector of
each query was, so later blocks have to beat that, and each pair of blocks passes
on at most k vectors for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries to a block.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024

# Shares of the lists after which the bounds are compared.
STEPS = (0.1, 0.25, 0.5)

# Reading goes on while a step leaves at most this share of the vectors in question.  Where the
# first queries of a block end above it, the others of the block don't read the lists.
WORTH_READING = 0.5
TRIAL_QUERIES = 8


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(vec_id, vec): floor(scale * x) of every component; vectors with null or non-finite ones are left out."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return vectors.filter(F.col(id_col).isNotNull() & x.isNotNull() & ~bad).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vec"))


def _blocks(most: int):
    """Task function: rows (vec_id, vec) to rows (n, ids, dims, matrix) of at most ``most`` vectors of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy()
            ends = np.cumsum(sizes)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                for a in range(0, len(rows), most):
                    part = rows[a : a + most]
                    matrix = values[(ends[part] - dims)[:, None] + np.arange(dims)].astype("<i8")
                    yield pa.record_batch(
                        [
                            pa.array([int(dims)], pa.int32()),
                            pa.array([ids[part].astype("<i8").tobytes()], pa.binary()),
                            pa.array([matrix.tobytes()], pa.binary()),
                        ],
                        names=["dims", "ids", "matrix"],
                    )

    return run


class SortedLists:
    """The components of a block of vectors, each dimension in ascending order."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.order = np.argsort(matrix, axis=0).T
        self.sorted = np.take_along_axis(matrix.T, self.order, axis=1).astype(np.float64)

    def _read(self, query: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The first ``depth`` entries of every list that matters to a query, from its best end.

        Returns the vectors read, what each adds to its score, and per entry the
        most (least) that a vector not yet read in that list can add.
        """
        n, parts = len(self.ids), []
        # Columns read, the last of them, and the far end of the list.
        for dims, own, last, far in (
            (query > 0, slice(n - depth, n), n - depth, 0),
            (query < 0, slice(0, depth), depth - 1, n - 1),
        ):
            values = self.sorted[dims] * query[dims].astype(np.float64)[:, None]
            ends = (np.repeat(values[:, end], depth) for end in (last, far))
            parts.append((self.order[dims, own].ravel(), values[:, own].ravel(), *ends))
        return tuple(np.concatenate(p) for p in zip(*parts, strict=True))

    def in_question(self, query: np.ndarray, others: np.ndarray, k: int, bar: float) -> np.ndarray:
        """The vectors among ``others`` (a mask) that may be among a query's k best and reach ``bar``."""
        n, left = len(self.ids), others
        for share in STEPS if query.any() else ():
            depth = max(1, int(n * share))
            rows, gained, most, least = self._read(query, depth)
            upper = most.sum() / depth + np.bincount(rows, gained - most, n)
            lower = least.sum() / depth + np.bincount(rows, gained - least, n)
            bar = max(bar, np.partition(lower[others], -k)[-k])
            left = others & (upper >= bar - 1e-9 * abs(bar))
            count = np.count_nonzero(left)
            if count <= max(4 * k, n // 50) or count > WORTH_READING * n:
                break
        return left

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, bars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of its k best vectors but its own, best first, ties by id.

        Vectors below the query's entry of ``bars`` are left out; it rises to the score of the k-th best.
        """
        # Sums of whole numbers below 2**53 are exact in floating point, where products are far faster.
        largest = float(np.abs(self.matrix).max(initial=0)) * float(np.abs(queries).max(initial=0)) * self.matrix.shape[1]
        exact = np.float64 if largest < 2**53 else np.int64
        matrix, columns = self.matrix.astype(exact), queries.T.astype(exact)
        scores, useful = matrix @ columns, 0
        for at, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
            left = self.ids != query_id
            own = min(k, int(np.count_nonzero(left)))
            if own and (at < TRIAL_QUERIES or useful):
                left = self.in_question(query, left, own, bars[at])
                useful += np.count_nonzero(left) <= WORTH_READING * len(left)
            rows = np.flatnonzero(left & (scores[:, at] >= bars[at]))
            if len(rows) > k:
                rows = rows[scores[rows, at] >= np.partition(scores[rows, at], -k)[-k]]
            top = rows[np.lexsort((self.ids[rows], -scores[rows, at]))[:k]]
            if len(top) == k and exact is np.float64:
                bars[at] = max(bars[at], scores[top[-1], at])
            yield self.ids[top], scores[top, at].astype(np.int64)


def _search(k: int):
    """Task function: pairs of blocks to rows (query_id, vec_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[bytes, SortedLists] | None = None
        bars: dict[bytes, np.ndarray] = {}  # by block of queries
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                if known is None or known[0] != row["ids"]:
                    ids = np.frombuffer(row["ids"], "<i8")
                    known = row["ids"], SortedLists(ids, np.frombuffer(row["matrix"], "<i8").reshape(len(ids), dims))
                queries = np.frombuffer(row["query_ids"], "<i8")
                vectors = np.frombuffer(row["queries"], "<i8").reshape(len(queries), dims)
                own_bars = bars.setdefault(row["query_ids"], np.full(len(queries), -np.inf))
                found = list(known[1].best(queries, vectors, k, own_bars))
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(queries, [len(ids) for ids, _ in found])),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query its k best vectors: query_id, rank, vec_id, score.

    Vectors become integers, floor(scale * x), and the score is their inner
    product.  A query never finds rows with its own id.  Ties go to the smaller
    id; fewer than k vectors are all returned.  Rows without an id, null vectors
    and those with a null, infinite or NaN component take no part, as queries or
    otherwise, and
    a query meets only vectors of its own length.  Of query rows that repeat an
    id one is used; repeated vectors are found each.  Other columns are ignored.
    """
    data = integer_vectors(vectors, id_col, vector_col, scale)
    asked = integer_vectors(queries, id_col, vector_col, scale).groupBy("vec_id").agg(F.min("vec").alias("vec"))
    # A grid of vector and query blocks: each pair of cells meets in one place, found by equal keys.
    rows, columns = (max(1, -(-df.count() // (2 * n))) for df, n in ((data, BLOCK_VECTORS), (asked, BLOCK_QUERIES)))
    schema = "dims int, ids binary, matrix binary"
    cell = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    of_data = data.mapInArrow(_blocks(BLOCK_VECTORS), schema).withColumn("_row", cell(rows)).withColumn("_column", every(columns))
    of_queries = (
        asked.mapInArrow(_blocks(BLOCK_QUERIES), schema)
        .withColumn("_column", cell(columns))
        .withColumn("_row", every(rows))
        .withColumnsRenamed({"ids": "query_ids", "matrix": "queries"})
    )
    pairs = of_data.join(of_queries, ["dims", "_row", "_column"])
    found = pairs.select("dims", "ids", "matrix", "query_ids", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Near duplicates by an LSH forest over MinHash signatures, confirmed on full shingle sets.

Every text has a signature of MinHash values.  A tree of the forest orders the
texts by their signatures, each tree beginning at another value.  Texts that
share the first values in a tree's order form a region; a region with too many
texts is looked at again with longer common prefixes, so dense regions go
deeper than sparse ones.  The texts of a region are compared in full, and links
are joined to components.

Texts with equal shingle sets are one node of the forest, so groups of copies
cost one comparison.  Within a region only enough comparisons are made to settle
who is connected: never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.components import connected_components
from claimscope.llm.words import mix, shingle_hashes, slices
from claimscope.operators.joins import join_checked
from claimscope.sources.store import RunFolder

# Values in a signature, and trees; neighbouring trees begin VALUES / TREES values apart.
VALUES = 64
TREES = 16

# Lengths of the common prefixes that make a region, tried in turn while it has too many texts.
DEPTHS = (4, 6, 9, 14, 24, VALUES)

# Linked texts share the first prefix in some tree with at least this probability.
LEAST_FOUND = 0.999

# Texts with different shingle sets that one region may have.
MOST_IN_REGION = 2048

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(words: int):
    """Task function: rows (node, doc_id, text) to (node, doc_id, n_shingles, set_key, signature)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                hashes, offsets = shingle_hashes(batch.column(2).slice(a, b - a), words)
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                signatures = np.zeros((b - a, VALUES), dtype="<u4")
                if len(filled):
                    for i, factor in enumerate(_FACTORS):
                        signatures[filled, i] = np.minimum.reduceat(hashes * factor, offsets[filled]) >> np.uint64(32)
                keys = [hashlib.blake2b(hashes[i:j], digest_size=16).digest() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(1).slice(a, b - a),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys, pa.binary()),
                        pa.array([s.tobytes() for s in signatures], pa.binary()),
                    ],
                    names=["node", "doc_id", "n_shingles", "set_key", "signature"],
                )

    return run


def prefix_depths(percent: int) -> tuple[int, ...]:
    """DEPTHS, beginning with a shorter one where texts that share ``percent`` percent need it."""
    for first in range(DEPTHS[0], 0, -1):
        if 1 - (1 - (percent / 100) ** first) ** TREES >= LEAST_FOUND:
            return first, *(depth for depth in DEPTHS if depth > first)
    raise ValueError(f"{TREES} trees miss too many texts that share only {percent} percent")


def _prefix(depth: int) -> Column:
    """A hash of the first ``depth`` values of the signature in the order of the row's tree."""
    begin = F.col("tree") * F.lit(4 * VALUES // TREES) + 1
    return F.xxhash64("tree", F.substring(F.concat("signature", "signature"), begin, F.lit(4 * depth)))


def _in_pieces(dense: DataFrame, next_prefix: Column) -> DataFrame:
    """Deal dense regions into pieces, each with the region's pivot: a text of its most common sort.

    ``dense`` has (region, node, n).  Texts near the pivot are connected through it.
    """
    kinds = dense.groupBy("region", next_prefix.alias("_kind")).agg(
        F.count(F.lit(1)).alias("_size"), F.min("node").alias("node"), F.first("n").alias("n")
    )
    pieces = F.ceil(F.col("n") / (MOST_IN_REGION // 2))
    pivots = kinds.groupBy("region").agg(F.max_by("node", F.struct("_size", "node")).alias("node"), F.first("n").alias("n"))
    pivots = pivots.select("region", "node", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("_piece"))
    dealt = dense.select("region", "node", F.pmod(F.xxhash64("node"), pieces).alias("_piece"))
    return dealt.unionByName(pivots).select(F.xxhash64("region", "_piece").alias("region"), "node")


def _regions(nodes: DataFrame, depths: tuple[int, ...], run: RunFolder) -> tuple[DataFrame, DataFrame | None]:
    """(region, node): the texts to compare with each other, each set of texts once.

    The second table has the members of regions that were too large at the
    first depth, if there are any: their pairs were not all compared.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    active = nodes.select("node", "signature", trees)
    found, large = [], None
    for level, depth in enumerate(depths):
        last = depth == depths[-1]
        active = active.withColumn("region", _prefix(depth))
        sizes = active.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        sizes = run.materialize(sizes, f"region_sizes_{level}")
        # Signatures are long and every text is in all trees, so they stay out of this shuffle.
        members = join_checked(active.select("region", "node", "tree"), sizes, "region", "inner")
        members = run.materialize(members, f"members_{level}")
        found.append(members.filter(F.col("n") <= MOST_IN_REGION).select("region", "node"))
        dense = members.filter(F.col("n") > MOST_IN_REGION)
        if dense.isEmpty():
            break
        dense = run.materialize(dense.join(nodes.hint("merge"), "node"), f"dense_{level}")
        if level == 0:
            large = dense.select("region", "node", "n")
        if level == 0 or last:
            found.append(_in_pieces(dense, _prefix(depths[min(level + 1, len(depths) - 1)])))
        active = dense.select("node", "signature", "tree")
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    # The same texts often meet in several trees; comparing them once is enough.
    sets = together.groupBy("region").agg(F.array_sort(F.collect_set("node")).alias("nodes")).select("nodes").distinct()
    sets = sets.filter(F.size("nodes") > 1)
    return sets.select(F.xxhash64("nodes").alias("region"), F.explode("nodes").alias("node")), large


def _open_pairs(large: DataFrame, components: DataFrame, run: RunFolder) -> DataFrame:
    """(region, node, known): what is left to compare in regions that were too large at first.

    By now most texts of such a region are in one component.  Only the others
    can have links that were missed, so they meet every text of the region, in
    blocks of bounded size.  ``known`` is the component of the text.
    """
    labelled = large.join(components.hint("merge"), "node", "left").select(
        "region", "node", "n", F.coalesce("component", "node").alias("known")
    )
    labelled = run.materialize(labelled, "large_regions")
    main = labelled.groupBy("region", "known").count().groupBy("region").agg(F.max_by("known", "count").alias("_main"))
    others = join_checked(labelled, main, "region", "inner").filter("known <> _main").drop("_main")
    half = MOST_IN_REGION // 2
    pieces = F.ceil(F.col("n") / half)
    sizes = others.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / half).alias("_chunks"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    share = lambda n: F.pmod(F.xxhash64("node"), n)
    cells = ["region", "node", "known", "_chunk", "_piece"]
    of_others = join_checked(others, sizes, "region", "inner").withColumns({"_chunk": share(F.col("_chunks")), "_piece": every(pieces)})
    of_all = join_checked(labelled, sizes, "region", "inner").withColumns({"_piece": share(pieces), "_chunk": every(F.col("_chunks"))})
    both = of_others.select(*cells).unionByName(of_all.select(*cells))
    return both.select(F.xxhash64("region", "_chunk", "_piece").alias("region"), "node", "known").distinct()


def link_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Components of sets linked where 100 * shared >= percent * united; the first index of each names it.

    Sets with equal values in ``known`` are connected from the start.  Each step compares one set with all others.  It ends when every pair that
    was not compared is connected anyway.
    """
    n = len(sets)
    label = np.arange(n)
    if known is not None:
        _, first, group = np.unique(known, return_index=True, return_inverse=True)
        label = first[group]
    sizes = np.fromiter(map(len, sets), np.int64, n)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(n, dtype=bool)
    while True:
        open_labels, counts = np.unique(label[waiting], return_counts=True)
        if len(open_labels) < 2:
            return label
        # One from the smallest open component, so that the largest may never need a step.
        pivot = int(np.flatnonzero(waiting & (label == open_labels[counts.argmin()]))[0])
        own = np.zeros(len(values), dtype=bool)
        own[codes[offsets[pivot] : offsets[pivot + 1]]] = True
        shared = np.add.reduceat(own[codes], offsets[:-1], dtype=np.int64)
        linked = 100 * shared >= percent * (sizes + sizes[pivot] - shared)
        joined = np.unique(label[linked])
        label[np.isin(label, joined)] = joined[0]
        waiting[pivot] = False


def _links(words: int, percent: int):
    """Task function: rows (region, node, known, text) with each region's rows together, to edges (a, b)."""

    def region_edges(nodes: np.ndarray, known: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        label = link_sets(sets, percent, np.array(known))
        own = label != np.arange(len(label))
        return nodes[own], nodes[label[own]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, known, sets = None, [], [], []
        for batch in batches:
            regions, ids, components = (batch.column(i).to_numpy() for i in range(3))
            edges = []
            for a, b in slices(batch.column(3)):
                hashes, offsets = shingle_hashes(batch.column(3).slice(a, b - a), words)
                for i in range(b - a):
                    if regions[a + i] != region:
                        if len(nodes) > 1:
                            edges.append(region_edges(np.array(nodes), known, sets))
                        region, nodes, known, sets = regions[a + i], [], [], []
                    nodes.append(ids[a + i])
                    known.append(components[a + i])
                    sets.append(hashes[offsets[i] : offsets[i + 1]])
            if edges:
                yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*edges, strict=True)], names=["a", "b"])
        if len(nodes) > 1:
            yield pa.record_batch([pa.array(side) for side in region_edges(np.array(nodes), known, sets)], names=["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles share
    at least ``percent`` percent of their union; ``component_id`` is the
    smallest id that links lead to.  Case of A-Z does not matter.  A text with
    fewer words is one shingle; a text without words, or null, has none and is
    linked with nothing.  Of rows that repeat an id the texts are compared under
    that id.  Rows without an id are compared like all others, but give their
    component no name and are not kept; a component in which no row has an id is
    null, and all its rows are kept.  Ids must be integers; other columns are
    ignored.  A ``percent`` so low that links would be missed is an error.
    """
    depths = prefix_depths(percent)
    run = RunFolder(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # A hash of the text stands in for a missing id.
    rows = rows.select(F.coalesce("doc_id", F.xxhash64("text")).alias("node"), "doc_id", "text")
    schema = "node long, doc_id long, n_shingles long, set_key binary, signature binary"
    sketches = run.materialize(rows.mapInArrow(_sketches(words), schema), "sketches")
    # Copies without an id share their stand-in, and one of them is enough to compare.
    nameless = rows.filter("doc_id IS NULL").groupBy("node").agg(F.first("text").alias("text"))
    texts = rows.filter("doc_id IS NOT NULL").select("node", "text").unionByName(run.materialize(nameless, "nameless"))
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "node", "signature")).alias("_first"))
        .select("set_key", "_first.*")
    )
    nodes = run.materialize(nodes, "nodes")
    regions, large = _regions(nodes.select("node", "signature"), depths, run)

    def links(compared: DataFrame, name: str) -> DataFrame:
        compared = run.materialize(compared, name)
        # Both sides grow with the corpus, so this is a merge join at every size.
        wanted = texts.join(compared.hint("merge"), "node")
        together = wanted.select("region", "node", "known", "text").repartition("region").sortWithinPartitions("region")
        return run.materialize(together.mapInArrow(_links(words, percent), "a long, b long"), f"{name}_links")

    edges = links(regions.withColumn("known", F.col("node")), "regions")
    components = connected_components(edges)
    if large is not None:
        components = connected_components(edges.unionByName(links(_open_pairs(large, components, run), "open_pairs")))
    joined = nodes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"), F.when(~F.col("nameless"), F.col("node")).alias("name")
    )
    joined = run.materialize(joined, "components")
    # Where a stand-in is the smallest node, the smallest id takes its place.
    renamed = joined.groupBy("component").agg(F.min("name").alias("component_id")).filter("NOT component_id <=> component")
    renamed = run.materialize(renamed.withColumn("renamed", F.lit(True)), "renamed")
    named = join_checked(joined, renamed, "component", "left").select(
        "set_key", F.when(F.col("renamed"), F.col("component_id")).otherwise(F.col("component")).alias("component_id")
    )
    return sketches.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )

"""Mix sources to target weights by thresholds on a hash of the document id.

Each source gets a word budget from its weight.  A document is taken a whole
number of times, the same for all documents of its source, and once more if its
hash lies below the source's threshold.  The thresholds come from histograms of
words by hash bucket: the bucket in which a budget runs out is split into finer
buckets, three times, so no document is ever sorted or collected.  Only
DataFrame functions take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.joins import join_checked
from claimscope.sources.store import RunFolder

WEIGHTS = (5.0, 2.0, 1.0)

# No document is taken more often than this.
MOST_REPEATS = 3

# Each level splits a bucket into 2**LEVEL_BITS; all levels together tell 2**36 hashes apart.
LEVEL_BITS = 12
LEVELS = 3

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Word targets from a table (source, source_size) with one row per source.

    The sources in order of their names (by code point, null last) get the
    weights in turn.  Together the targets equal all words.  A target above
    ``most_repeats`` times its source's size stops there, and what is over is
    shared among the others by weight, until none is above.

    A source reaches its limit sooner the smaller its limit per weight, so
    one running sum in that order finds all that do.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_per_weight", "_nth")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_nth") % len(weights) + 1)
    limited = (
        sizes.withColumn("_nth", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("_per_weight", F.col("_limit") / F.col("_weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    shared = limited.withColumn("_level", left / F.sum("_weight").over(later))
    # The level at the first source that stays below its limit holds for all after it.
    level = F.min(F.when(F.col("_per_weight") > F.col("_level"), F.struct("_per_weight", "_nth", "_level"))).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(F.col("_final") * F.col("_weight"), F.col("_limit")))
    return shared.withColumn("_final", level["_level"]).select("source", "source_size", target.alias("target"))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, _whole, _below): how often every document is taken, and the hash below which once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = targets.select("source", whole.cast("long").alias("_whole"), "source_size", "target").select(
        "source",
        "_whole",
        (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("long").alias("_prefix"),
    )
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        bucket = F.shiftright("_hash", shift)
        inside = join_checked(
            docs.withColumn("_bucket", bucket).withColumn("_prefix", F.shiftright("_bucket", LEVEL_BITS)),
            state.select(F.struct("source").alias("_key"), "_prefix", "_left", "_whole"),
            ["_key", "_prefix"],
            "inner",
        )
        sums = inside.groupBy("_key", "_bucket").agg(
            F.sum("size").alias("_size"), F.first("_left").alias("_left"), F.first("_whole").alias("_whole")
        )
        up_to = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.withColumn("_before", F.coalesce(F.sum("_size").over(up_to), F.lit(0)))
        # The last bucket that starts within the budget is the one in which it runs out.
        running = before.filter(F.col("_before") <= F.col("_left")).groupBy("_key")
        last = F.struct("_bucket", "_before", "_size", "_left", "_whole")
        state = running.agg(F.max(last).alias("_last")).select(
            F.col("_key.source").alias("source"),
            F.col("_last._whole").alias("_whole"),
            (F.col("_last._left") - F.col("_last._before")).alias("_left"),
            F.col("_last._bucket").alias("_prefix"),
            F.col("_last._size").alias("_size"),
        )
        state = RunFolder(docs.sparkSession).materialize(state, f"thresholds_{level}")
    # The last bucket holds a document or two: taken if that comes nearer to the target.
    nearer = (F.col("_size") - F.col("_left")) < F.col("_left")
    return state.select("source", "_whole", (F.col("_prefix") + nearer.cast("long")).alias("_below"))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - LEVEL_BITS * LEVELS)


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and the plan: one row per source with its target and threshold.

    The first table has (doc_id, _key, size, _hash), the second (_key,
    source_size, target, _whole, _below); _key is a struct of the source's name.
    """
    run = RunFolder(docs.sparkSession)
    sized = run.materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.struct(F.col(source_col).alias("source")).alias("_key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _hash(id_col).alias("_hash"),
        ),
        "sizes",
    )
    sizes = sized.groupBy("_key").agg(F.sum("size").alias("source_size")).select("_key.source", "source_size")
    targets = run.materialize(source_targets(sizes, weights, most_repeats), "targets")
    below = _thresholds(sized, targets)
    plan = targets.join(below, targets["source"].eqNullSafe(below["source"]), "left").select(
        F.struct(targets["source"]).alias("_key"), "source_size", "target", "_whole", "_below"
    )
    return sized, run.materialize(plan, "plan")


def _repeats(hash_: Column, most_repeats: int) -> Column:
    once_more = F.coalesce((hash_ < F.col("_below")).cast("long"), F.lit(0))
    return F.least(F.coalesce("_whole", F.lit(0)) + once_more, F.lit(most_repeats)).cast("long")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, repeats, taken.

    ``size`` counts the words of the text (null: 0), ``taken`` is size times
    ``repeats``.  Documents without a source form a source of their own.  Rows
    that repeat an id share its hash and so its number of repeats; reruns agree
    for the same reason.  The taken words of a source miss its target by at
    most one document, or by the rows that repeat one id.  Sources without
    words take nothing.  The targets are computed from one row per source.
    Other columns of ``docs`` are ignored.
    """
    sized, plan = mixing_plan(docs, id_col, text_col, source_col, weights, most_repeats)
    mixed = join_checked(sized, plan, "_key", "inner").withColumn("repeats", _repeats(F.col("_hash"), most_repeats))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it.

    Only the plan, one row per source, is joined to the documents.
    """
    _, plan = mixing_plan(docs, id_col, text_col, source_col, weights, most_repeats)
    # The documents' own columns travel in one struct, so none can clash with the plan's.
    key = F.struct(F.col(source_col).alias("source"))
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_id"), key.alias("_key"))
    taken = join_checked(keyed, plan.drop("source_size", "target"), "_key", "inner")
    copies = F.explode(F.array_repeat(F.lit(True), _repeats(_hash("_id"), most_repeats).cast("int")))
    return taken.select("_doc", copies).select("_doc.*")

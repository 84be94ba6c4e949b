"""How far the features of a new batch have moved from those a classifier was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.matrix import FEATURE_COLUMNS
from claimscope.plans.batches import labelled_and_other
from claimscope.plans.features import build_feature_table
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

# Quantiles compared, and the reciprocal of the error of their ranks: drift is off by at most 0.004.
QUANTILES = 500
RANK_ACCURACY = 2000

# Features summarised side by side: a row is handed on once for each block, not once for each feature.
_BLOCK = 8


def summarise(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """feature, mean and quantiles of each feature; no rows for an empty table.

    Each task summarises its rows in mergeable sketches, so one pass does and no
    values are shuffled.
    """
    blocks = []
    for start in range(0, len(features), _BLOCK):
        own = [*features[start : start + _BLOCK], *[None] * _BLOCK][:_BLOCK]
        cells = [F.col(c) if c else F.lit(None).cast("double") for c in own]
        blocks.append(F.struct(F.lit(start).alias("start"), *[c.cast("double").alias(f"v{i}") for i, c in enumerate(cells)]))
    shares = [q / QUANTILES for q in range(1, QUANTILES + 1)]
    measures = [
        F.struct(
            F.lit(i).alias("place"),
            F.avg(f"v{i}").alias("mean"),
            F.percentile_approx(f"v{i}", shares, RANK_ACCURACY).alias("quantiles"),
        )
        for i in range(_BLOCK)
    ]
    found = rows.select(F.explode(F.array(*blocks)).alias("block")).select("block.*").groupBy("start").agg(F.array(*measures).alias("measures"))
    place = F.col("start") + F.col("measure.place")
    names = F.array(*[F.lit(c) for c in features])
    return (
        found.select("start", F.explode("measures").alias("measure"))
        .filter(place < len(features))
        .select(F.get(names, place).alias("feature"), "measure.mean", "measure.quantiles")
    )


def drift(earlier: DataFrame, new: DataFrame, features: Sequence[str], run: RunFolder) -> DataFrame:
    """One row per feature: feature, mean_earlier, mean_new and drift.

    Drift is the greatest difference, over all numbers, between the shares of
    earlier and of new rows with at most that value: 0 where the distributions
    are the same, 1 where they don't overlap.  It is null if a batch has no rows.
    """
    # From here on there are a few hundred numbers for each feature.
    sides = {name: run.materialize(summarise(rows, features), name) for name, rows in (("earlier", earlier), ("new", new))}
    steps = [
        side.select("feature", F.explode("quantiles").alias("value"), F.lit(sign).alias("step"))
        for side, sign in zip(sides.values(), (1, -1), strict=True)
    ]
    # Rows with the same value count together: the window takes in all of them.
    until = Window.partitionBy("feature").orderBy("value")
    moved = steps[0].unionByName(steps[1]).select("feature", F.abs(F.sum("step").over(until)).alias("apart"))
    moved = moved.groupBy("feature").agg((F.max("apart") / QUANTILES).alias("drift"))
    table = earlier.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    for name, side in sides.items():
        table = table.join(side.select("feature", F.col("mean").alias(f"mean_{name}")), "feature", "left")
    both = F.col("mean_earlier").isNotNull() & F.col("mean_new").isNotNull()
    return table.join(moved, "feature", "left").select("feature", "mean_earlier", "mean_new", F.when(both, F.col("drift")).alias("drift"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the claims without a label has moved from those of labelled providers."""
    run = RunFolder(spark)
    batches = zip(("earlier", "new"), labelled_and_other(spark, ClaimInputs.in_folder(folder)), strict=True)
    tables = [run.materialize(build_feature_table(spark, batch), f"{name}_features") for name, batch in batches]
    return drift(*tables, FEATURE_COLUMNS, run)

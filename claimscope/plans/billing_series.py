"""When a provider's billing changed: its year cut into stretches of steady numbers of claims."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.columns import lenient_date
from claimscope.operators.prepare import stack_claims
from claimscope.sources.tables import ClaimInputs

# The days that claims cover, both included.
FIRST_DAY, LAST_DAY = datetime.date(2008, 11, 1), datetime.date(2009, 12, 31)

# A stretch has at least this many days, and must raise the log-likelihood by this much.
LEAST_DAYS = 30
STRETCH_COST = 12.0

# Providers cut at once in a task: bounds its memory.
_ROWS = 512


def cut_series(series: np.ndarray, least: int = LEAST_DAYS, cost: float = STRETCH_COST) -> list[list[int]]:
    """Where the stretches of each row of daily counts begin.

    Of all ways to cut a row into stretches of at least ``least`` days, the one
    with the greatest sum of n * ln(n / days) - ``cost`` over its stretches of n
    claims (the likelihood of steady daily rates).  Of equal ones, that with the
    fewest stretches, then the earliest cuts.
    """
    rows, days = series.shape
    if days < least:
        raise ValueError(f"a series of {days} days has no stretch of {least}")
    before = np.concatenate([np.zeros((rows, 1)), np.cumsum(series, axis=1, dtype=float)], axis=1)
    best = np.full((rows, days + 1), -np.inf)  # of the days from here on
    best[:, days] = 0
    pieces = np.zeros((rows, days + 1), dtype=np.int32)
    following = np.full((rows, days + 1), days)
    for day in [*range(days - least, least - 1, -1), 0]:
        ends = np.arange(day + least, days + 1)
        n = before[:, ends] - before[:, [day]]
        value = n * np.log(np.maximum(n, 1) / (ends - day)) - cost + best[:, ends]
        top = value.max(axis=1, keepdims=True)
        # Equal sums may differ in their last digits.
        equal = value >= top - 1e-9 - 1e-13 * np.abs(top)
        count = np.where(equal, pieces[:, ends], days)
        chosen = count.argmin(axis=1)
        best[:, day] = top[:, 0]
        pieces[:, day] = count.min(axis=1) + 1
        following[:, day] = ends[chosen]
    begins = []
    for row in following.tolist():
        cuts = [0]
        while row[cuts[-1]] < days:
            cuts.append(row[cuts[-1]])
        begins.append(cuts)
    return begins


def _stretches(days: int, least: int, cost: float):
    """Task function: rows (Provider, counts by day) to one row per stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                counts = batch.column(1)
                filled = counts.flatten()
                series = np.zeros((batch.num_rows, days), dtype=np.int64)
                row = np.repeat(np.arange(batch.num_rows), counts.value_lengths().to_numpy())
                series[row, filled.field("day").to_numpy()] = filled.field("n").to_numpy()
                begins = cut_series(series, least, cost)
                sizes = [len(cuts) for cuts in begins]
                first = np.concatenate(begins)
                last = np.concatenate([[*cuts[1:], days] for cuts in begins]) - 1
                row = np.repeat(np.arange(batch.num_rows), sizes)
                total = np.concatenate([np.zeros((batch.num_rows, 1), np.int64), series.cumsum(axis=1)], axis=1)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array(first, pa.int32()),
                        pa.array(last, pa.int32()),
                        pa.array(total[row, last + 1] - total[row, first], pa.int64()),
                    ],
                    names=["Provider", "first", "last", "n_claims"],
                )

    return run


def steady_stretches(
    claims: DataFrame,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
    least: int = LEAST_DAYS,
    cost: float = STRETCH_COST,
) -> DataFrame:
    """Provider, first_day, last_day, n_claims and claims_per_day of each stretch of steady billing.

    A provider's stretches cover the whole period.  Claims that start on other
    days, or have no valid start date, don't count; a provider with no others has
    one stretch without claims.  Claims are counted by provider and day before
    they are brought together, so a provider is at most one number for each day.
    """
    days = (last_day - first_day).days + 1
    day = F.datediff(lenient_date(F.col("ClaimStartDt")), F.lit(first_day))
    daily = claims.groupBy("Provider", F.when(day.between(0, days - 1), day).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    on_day = F.when(F.col("day").isNotNull(), F.struct("day", "n"))
    series = daily.groupBy("Provider").agg(F.collect_list(on_day).alias("counts"))
    found = series.mapInArrow(_stretches(days, least, cost), "Provider string, first int, last int, n_claims long")
    return found.select(
        "Provider",
        F.date_add(F.lit(first_day), F.col("first")).alias("first_day"),
        F.date_add(F.lit(first_day), F.col("last")).alias("last_day"),
        "n_claims",
        (F.col("n_claims") / (F.col("last") - F.col("first") + 1)).alias("claims_per_day"),
    )


def billing_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's stretches of steady billing; a jump lies between two of them."""
    inputs = ClaimInputs.in_folder(folder)
    return steady_stretches(stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims")))

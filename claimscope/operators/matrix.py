"""The claim feature table and its standardisation.

``FEATURE_COLUMNS`` is the one ordered list of the 208 features; fitting and
scoring both use it, so a model always sees its features in the same order.
The table keeps ``Provider`` and ``ClaimID`` beside the features, so results
are tied to claims by key, never by row position.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.encoding import DIAGNOSIS_ENCODED, PROCEDURE_ENCODED
from claimscope.operators.group_features import COUNT_COLUMNS, MEAN_COLUMNS
from claimscope.sources.schemas import ANNUAL_AMOUNTS, CHRONIC_CONDITIONS, COVERAGE_MONTHS

ID_COLUMNS = ["Provider", "ClaimID"]
_STATS_VECTOR = "_scaling_input"

# Claim and member attributes used as they are, in feature order.
BASE_FEATURES = [
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    "Admitted",
    "Gender",
    "Race",
    "RenalDiseaseIndicator",
    *COVERAGE_MONTHS,
    *CHRONIC_CONDITIONS,
    *ANNUAL_AMOUNTS,
    "WhetherDead",
    "AdmitForDays",
]

FEATURE_COLUMNS = [*BASE_FEATURES, *MEAN_COLUMNS, *COUNT_COLUMNS, *DIAGNOSIS_ENCODED, *PROCEDURE_ENCODED]


def feature_table(
    rows: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    sources: Mapping[str, Column] | None = None,
    ids: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Ids plus features as doubles, a missing (null or NaN) value filled with 0.

    ``sources`` may give the expression of a feature (for example a field of a
    struct column); other features are read from the column of that name.
    """
    given = dict(sources or {})

    def value(c: str) -> Column:
        return given.get(c, F.col(c)).cast("double")

    filled = [F.coalesce(F.nanvl(value(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c) for c in features]
    return rows.select(*ids, *filled)


def scaling_stats(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[float, float]]:
    """(mean, scale) per column: one aggregate pass; scale is the population std, 1 where it is 0.

    The columns travel as one vector through Spark ML's ``Summarizer``: a
    single compact aggregate whose per-task buffer is a few numbers per
    column, where one SQL aggregate of two expressions per column spends more
    time generating code than reading data.  ``Summarizer`` reports the sample
    variance, which is turned into the population variance.  The result is two
    numbers per column, so it goes to the driver whole.  Missing values must be
    filled first (see :func:`feature_table`).
    """
    cols = list(columns)
    if features.isEmpty():
        return [(0.0, 1.0)] * len(cols)
    vector = VectorAssembler(inputCols=cols, outputCol=_STATS_VECTOR, handleInvalid="error").transform(
        features.select(*cols)
    )
    summary = vector.select(
        Summarizer.metrics("count", "mean", "variance").summary(F.col(_STATS_VECTOR)).alias("s")
    ).first()["s"]
    n = int(summary["count"])
    out = []
    for mean, sample_var in zip(summary["mean"].toArray(), summary["variance"].toArray()):
        var = max(float(sample_var), 0.0) * (n - 1) / n
        std = math.sqrt(var)
        out.append((float(mean), 1.0 if std == 0.0 else std))
    return out


def apply_scaling(features: DataFrame, stats: Sequence[tuple[float, float]], columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """z-scores ``(x - mean) / scale`` with the given per-column stats."""
    keep = [c for c in features.columns if c not in set(columns)]
    scaled = [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in zip(columns, stats)]
    return features.select(*keep, *scaled)


def standardize(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Standardise every feature over this batch (population std; zero std kept as 1)."""
    return apply_scaling(features, scaling_stats(features, columns), columns)

"""Score texts for toxicity without holding mentions of a group against them.

A logistic model on words and their beginnings is fitted on labelled documents.
Where a labelled text names a group of people, a counterfactual copy names
another group instead, and the fit pays for every difference between the two
scores.  So what a text says counts, not whom it mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import slices, text_bytes, word_hashes, word_spans
from claimscope.sources.store import RunFolder

# Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino"),
    ("old", "young"),
)

# Labelled documents that the model is fitted on.
SAMPLE_DOCUMENTS = 20_000

# Features are counted by the leading bits of their hashes.
FEATURE_BITS = 20

# Characters of a word's beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)

# A feature is used if so many documents have it and its chi-squared statistic is so high.
LEAST_DOCUMENTS = 4
LEAST_CHI_SQUARED = 15.0

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[ord(c) for c in ".,;:!?\"')("]] = True


@dataclass
class ToxicityModel:
    """Weights by feature and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features, offsets = text_features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        z = self.intercept + sums[offsets[1:]] - sums[offsets[:-1]]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text end to end, with repeats, and the offsets of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    # One punctuation mark at the end is not part of a word.
    ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    begins = (data & 0xC0) != 0x80
    place = np.cumsum(begins)  # characters up to each byte
    edges = np.concatenate([np.flatnonzero(begins), np.full(max(BEGINNINGS) + 1, len(data))])
    out = [word_hashes(data, starts, ends)]
    for n in BEGINNINGS:
        # A word that is no longer than the beginning has itself once more, which is harmless.
        out.append(word_hashes(data, starts, np.minimum(edges[place[starts] - 1 + n], ends)) + np.uint64(n << 54))
    features = np.stack(out, axis=1).ravel() >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), first * len(out)


def swap_terms(text: str, groups: Sequence[Sequence[str]]) -> str | None:
    """The text with every identity term replaced by the next of its line; None if it has none."""
    following = {a: b for g in groups for a, b in zip(g, [*g[1:], g[0]], strict=True)}
    pattern = r"\b(?:" + "|".join(sorted(map(re.escape, following), key=len, reverse=True)) + r")\b"
    swapped, n = re.subn(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)
    return swapped if n else None


def _distinct(features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of the distinct features of each text."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    both = np.unique((rows << FEATURE_BITS) | features)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: rows (toxic, text) to (feature, toxic documents, other documents)."""
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int64)
    for batch in batches:
        toxic = batch.column(0).to_numpy().astype(np.int64)
        for a, b in slices(batch.column(1)):
            rows, features = _distinct(*text_features(batch.column(1).slice(a, b - a)))
            np.add.at(counts, (1 - toxic[a + rows], features), 1)
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some])], names=["feature", "toxic", "other"])


def _examples(chosen: np.ndarray, groups: Sequence[Sequence[str]]):
    """Task function: rows (toxic, text) to (toxic, swapped, features), counterfactual copies after their originals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(1 << FEATURE_BITS, dtype=bool)
        used[chosen] = True
        for batch in batches:
            labels, flags, texts = [], [], []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                other = swap_terms(text or "", groups)
                for swapped, t in ((False, text), (True, other)):
                    if not swapped or t is not None:
                        labels.append(toxic)
                        flags.append(swapped)
                        texts.append(t)
            texts, lists = pa.array(texts, pa.large_string()), []
            for a, b in slices(texts):
                features, offsets = text_features(texts.slice(a, b - a))
                lists += [f[used[f]] for f in np.split(features, offsets[1:-1])]
            yield pa.record_batch(
                [pa.array(labels, pa.int32()), pa.array(flags, pa.bool_()), pa.array([f.astype(np.int32) for f in lists], pa.list_(pa.int32()))],
                names=["toxic", "swapped", "features"],
            )

    return run


def fit_weights(
    labels: np.ndarray, swapped: np.ndarray, lists: list[np.ndarray], fairness: float, ridge: float = 0.02, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights by feature and intercept that minimise log loss, ridge penalty and counterfactual differences.

    A swapped example directly follows the one it was made from; it adds no log
    loss, but ``fairness`` times the squared difference of the two scores.
    """
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    names, columns = np.unique(np.concatenate([*lists, np.zeros(0, np.int32)]), return_inverse=True)
    rows = np.repeat(np.arange(len(lists)), sizes)
    copies = np.flatnonzero(swapped)
    real = ~swapped
    n, m = max(1, int(real.sum())), len(names)
    w, mean, square = np.zeros(m + 1), np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(rows, w[columns], len(lists))
        residual = np.where(real, 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels, 0.0)
        apart = 2 * fairness * (z[copies] - z[copies - 1])
        residual[copies] += apart
        np.subtract.at(residual, copies - 1, apart)
        slope = np.concatenate([np.bincount(columns, residual[rows], m) + ridge * n / 100 * w[:-1], [residual.sum()]]) / n
        # Adam: steps of a size of their own for every weight.
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[names] = w[:-1]
    return weights, float(w[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents: int = SAMPLE_DOCUMENTS,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``documents`` labelled documents, the same ones at every run.

    Labels that are null or belong to no document are ignored.  Without any
    label every text scores 0.5.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(documents)
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
    sample = RunFolder(docs.sparkSession).materialize(sample.select("toxic", "text"), "labelled_texts")

    counts = sample.mapInArrow(_count_features, "feature long, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    counts = counts.filter(F.col("a") + F.col("b") >= LEAST_DOCUMENTS).toArrow()  # at most 2**FEATURE_BITS rows
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    positive, total = float(sizes.get(1, 0)), float(sum(sizes.values()))
    a, b = (counts[c].to_numpy().astype(float) for c in "ab")
    expected = (a + b) * positive / max(total, 1.0)
    spread = expected * (1 - positive / max(total, 1.0)) * (1 - (a + b) / max(total, 1.0))
    chi_squared = (a - expected) ** 2 / np.maximum(spread, 1e-9)
    features = counts["feature"].to_numpy()[chi_squared >= LEAST_CHI_SQUARED]

    rows = sample.mapInArrow(_examples(features, identity_terms), "toxic int, swapped boolean, features array<int>").toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    lists = rows["features"].combine_chunks()
    lists = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
    swapped = rows["swapped"].to_numpy().astype(bool)
    return ToxicityModel(*fit_weights(rows["toxic"].to_numpy(), swapped, lists, fairness))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with score, the probability that the text is toxic, and predicted, 1 from 0.5 on.

    A null or empty text gets the score of a text without any telling word.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(a, b - a)) for a, b in slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    scored = docs.withColumn("score", score(F.col(text_col).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Tell the language of texts by Bloom filters that answer for all languages at once.

Position p of the filter holds one bit per language.  An n-gram's languages are
those whose bits are set at all of its positions, so one look-up returns every
language that has it.  A text belongs to the language with the most of its
n-grams, after the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import mix, slices, text_bytes, word_hashes

UNDETERMINED = "und"

# Characters to an n-gram.
GRAM = 4

# Positions of the filter and how many each n-gram has.
FILTER_BITS = 21
PROBES = 2

# Labelled documents of each language that a filter is fitted on.
SAMPLE_DOCUMENTS = 3_000

# An n-gram belongs to a language if it makes up this share of the language's n-grams,
# and at least this part of the share it has in the language that uses it most.
LEAST_SHARE = 1e-5
LEAST_PART = 0.1


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, end to end, and the offsets of each text.

    A text of fewer characters gives none.
    """
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    begins = np.flatnonzero((data & 0xC0) != 0x80)  # of characters
    first = np.searchsorted(begins, offsets)
    edges = np.concatenate([begins, [len(data)]])
    n = max(0, len(begins) - GRAM + 1)
    hashes = word_hashes(data, edges[:n], edges[GRAM : GRAM + n])
    inside = np.ones(n, dtype=bool)
    for back in range(1, GRAM):
        cuts = first[1:-1] - back
        inside[cuts[(cuts >= 0) & (cuts < n)]] = False  # n-grams that run into the next text
    kept = np.concatenate([[0], np.cumsum(inside)])
    return hashes[inside], kept[np.minimum(first, n)]


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    """The positions of each n-gram in the filter, one array per probe."""
    step = mix(hashes) >> np.uint64(64 - FILTER_BITS)
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return [((at + np.uint64(i) * step) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """Languages, and the filter: one row of 64-bit masks for every 64 of them."""

    languages: list[str]
    masks: np.ndarray

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the n-grams found, less expected false positives; per text its n-grams."""
        grams, offsets = _grams(texts)
        sizes = np.diff(offsets)
        found = np.zeros((len(sizes), len(self.languages)))
        filled = np.flatnonzero(sizes)
        if len(filled):
            probes = _positions(grams)
            for row, masks in enumerate(self.masks):
                common = masks[probes[0]]
                for at in probes[1:]:
                    common &= masks[at]
                for bit in range(min(64, len(self.languages) - 64 * row)):
                    one = masks.dtype.type(1 << bit)
                    count = np.add.reduceat((common & one) != 0, offsets[filled], dtype=np.int64)
                    false = np.mean((masks & one) != 0) ** PROBES
                    found[filled, 64 * row + bit] = np.maximum(0, count - false * sizes[filled]) / (1 - false)
        return found, sizes

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and coverage of each text.

        The score is the language's part of the n-grams found for all
        languages, the coverage its part of the text's n-grams.  A text
        without letters is undetermined.  Ties go to the language named first.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        found, sizes = self.hits(texts)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        best = found.argmax(axis=1)
        most = found[np.arange(len(found)), best]
        score = most / np.maximum(found.sum(axis=1), 1e-9)
        names = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best.tolist(), letters.tolist(), strict=True)]
        return names, np.where(letters, score, 0.0), np.where(letters, most / np.maximum(sizes, 1), 0.0)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: rows (lang, text) to rows (lang, gram, n), counted within the batch."""
    for batch in batches:
        languages = batch.column(0)
        for lang in pc.unique(languages).to_pylist():
            texts = batch.column(1).filter(pc.equal(languages, lang))
            for a, b in slices(texts):
                grams, n = np.unique(_grams(texts.slice(a, b - a))[0], return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )


def fit_language_filter(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
) -> LanguageFilter:
    """Fit a filter on at most about ``documents`` labelled documents of each language.

    A language keeps n-grams with a least share of its own, so it has at most
    1 / LEAST_SHARE of them, however many documents there are.  Rows without
    a language are ignored; without any labelled row there is no language and
    every text is undetermined.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((0, 1 << FILTER_BITS), np.uint64))
    # The same part of each language at every run: documents whose hash is below a limit.
    spread = 1 << 20
    limit = F.coalesce(*[F.when(F.col(lang_col) == k, F.lit(int(spread * min(1.0, documents / sizes[k])))) for k in languages])
    chosen = known.filter(F.pmod(F.xxhash64(F.col(id_col)), F.lit(spread)) < limit)
    counts = chosen.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        _count_grams, "lang string, gram long, n long"
    )
    counts = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    by_gram = counts.groupBy("gram").pivot("lang", languages).agg(F.first("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()
    total = {r["lang"]: r["n"] for r in totals}
    shares = [F.coalesce(F.col(f"`{k}`"), F.lit(0)) / F.lit(max(1, total.get(k, 1))) for k in languages]
    share = by_gram.select("gram", F.array(*shares).alias("shares")).withColumn("most", F.array_max("shares"))
    share = share.filter(F.col("most") >= LEAST_SHARE)
    has = F.transform("shares", lambda s: (s >= LEAST_SHARE) & (s >= F.col("most") * LEAST_PART))
    table = share.select("gram", has.alias("has")).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    has_lang = table["has"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(grams), len(languages))
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    masks = np.zeros((-(-len(languages) // 64), 1 << FILTER_BITS), dtype=kind)
    for at in _positions(grams):
        for k in range(len(languages)):
            masks[k // 64, at[has_lang[:, k]]] |= kind(1 << (k % 64))
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and coverage; columns of these names are replaced.

    Null texts and texts without a letter are ``und`` with score 0; a text of
    fewer characters than an n-gram, or with no known one, gets the first
    language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.arrow_udf("struct<lang_pred:string,score:double,coverage:double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(texts.slice(a, b - a)) for a, b in slices(texts)]
        names = [name for part in parts for name in part[0]]
        score, coverage = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in (1, 2))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(coverage)], ["lang_pred", "score", "coverage"]
        )

    found = docs.withColumn("_found", predict(F.col(text_col).cast("string")))
    return found.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score", "coverage")}).drop("_found")

"""Find word sequences that recur far more often than their parts suggest.

Phrases are paths in a weighted de Bruijn graph: an edge is a run of the most
words that a phrase may have, and links the node of all but its last word to that
of all but its first.  Only edges are counted in the texts.  How often a shorter
phrase occurs follows from the flow through its node: the edges that leave it,
plus the pieces of text that end there.  Where all of a node's flow comes from or
goes to one neighbour, the two lie on one path and only the longer phrase counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.words import mix, slices, text_bytes, word_hashes, word_spans
from claimscope.operators.joins import join_checked
from claimscope.sources.store import RunFolder

# Most words of a phrase, and how often a phrase must occur.
LONGEST = 5
LEAST_COUNT = 100

# Texts without a language count as this one.
NO_LANGUAGE = "und"

# Bits of the filter that tells frequent pairs of words, and bits that it has for each pair.
FILTER_BITS = 1 << 26
BITS_A_PAIR = 3

# Edges with the same first words (as many as this) are counted in one task, and spread over so many buckets.
SHARED_WORDS = 3
BUCKETS = 1 << 20

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Words:
    """The words of a batch of texts as arrays: where they are, their piece, their language, and hashes of neighbours."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        self.starts, self.ends, first = word_spans(self.data, offsets, _BETWEEN)
        rows = np.repeat(np.arange(len(texts)), np.diff(first))
        # Grows at every end of a piece and of a text.
        self.pieces = np.cumsum(_PIECE_END[self.data])[self.starts] + rows
        coded = langs.dictionary_encode()
        self.names, self.lang = coded.dictionary, coded.indices.to_numpy()[rows]
        data, offsets = text_bytes(self.names)
        salts = word_hashes(np.append(data, np.uint8(0)), offsets[:-1], offsets[1:])
        hashes = mix(word_hashes(self.data, self.starts, self.ends) ^ salts[self.lang])
        # Of each word with its successor, where the same piece has one.
        self.pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        self.linked = np.diff(self.pieces) == 0

    def counted(self, values: pa.Array, name: str, lang: np.ndarray) -> Iterator[pa.RecordBatch]:
        """How often each value occurs in each language."""
        table = pa.table({"lang": self.names.take(pa.array(lang)), name: values})
        counts = table.group_by(["lang", name], use_threads=False).aggregate([([], "count_all")])
        yield from counts.select(["lang", name, "count_all"]).rename_columns(["lang", name, "n"]).to_batches()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: rows (lang, text) to rows (lang, pair, n), pairs as hashes; null stands for all words."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            words = _Words(*(c.slice(a, b - a) for c in batch.columns))
            pairs = pa.array(words.pairs[words.linked].view(np.int64))
            yield from words.counted(pairs, "pair", words.lang[:-1][words.linked])
            yield from words.counted(pa.nulls(len(words.lang), pa.int64()), "pair", words.lang)


def _filter_bits(hashes: np.ndarray) -> list[np.ndarray]:
    """The bits that stand for each pair in the filter."""
    return [((hashes >> np.uint64(19 * i)) % np.uint64(FILTER_BITS)).astype(np.int64) for i in range(BITS_A_PAIR)]


def _filter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: rows (pair) to the parts of the filter that they set, (place, bits)."""
    for batch in batches:
        bits = np.unique(np.concatenate(_filter_bits(batch.column(0).to_numpy().view(np.uint64))))
        places, first = np.unique(bits >> 6, return_index=True)
        if len(places):
            parts = np.bitwise_or.reduceat(np.uint64(1) << (bits & 63).astype(np.uint64), first)
            yield pa.record_batch([pa.array(places), pa.array(parts.view(np.int64))], names=["place", "bits"])


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the column pair."""
    parts = pairs.select("pair").mapInArrow(_filter_parts, "place long, bits long")
    parts = parts.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most FILTER_BITS / 64 rows
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[parts["place"].to_numpy()] = parts["bits"].to_numpy()
    return out.view(np.uint8)


def _edges(frequent_pairs, longest: int):
    """Task function: rows (lang, text) to rows (lang, phrase, n).

    From each word on, the phrase takes as many words as it may have, up to the
    end of its piece or the next rare pair of words: no phrase with a rare pair
    occurs often enough, so the graph does without them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent_pairs.value
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = _Words(*(c.slice(a, b - a) for c in batch.columns))
                if not len(words.starts):
                    continue
                known = np.bitwise_and.reduce([(bits[at >> 3] >> (at & 7)) & 1 for at in _filter_bits(words.pairs)])
                run_ends = np.flatnonzero(np.append(~words.linked | (known == 0), True))
                place = np.arange(len(words.starts))
                last = np.minimum(place + longest - 1, run_ends[np.searchsorted(run_ends, place)])
                # The words end to end in lower case, each with a space behind it.
                sizes = words.ends - words.starts + 1
                to = np.cumsum(sizes)
                source = np.arange(to[-1]) + np.repeat(words.starts - to + sizes, sizes)
                text = _LOWER[words.data[np.minimum(source, len(words.data) - 1)]]
                text[to - 1] = 0x20
                begins = to - sizes
                lengths = to[last] - 1 - begins
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                letters = text[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)]
                phrases = pa.StringArray.from_buffers(len(place), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
                yield from words.counted(phrases, "phrase", words.lang)

    return run


def _first(phrase: str, words: str) -> Column:
    """The first words of a phrase, or the last ones for a negative number."""
    return F.expr(f"substring_index({phrase}, ' ', {words})")


def count_phrases(texts: DataFrame, longest: int, least: int, run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases that occur at least ``least`` times, and (lang, n) of all words."""
    # Tasks send counts, so a common pair is a few rows, and counting once more before the shuffle gains little.
    pairs = texts.mapInArrow(_count_pairs, "lang string, pair long, n long").repartition("lang", "pair")
    pairs = pairs.groupBy("lang", "pair").agg(F.sum("n").alias("n"))
    pairs = run.materialize(pairs.filter(F.col("pair").isNull() | (F.col("n") >= least)), "pairs")
    shared = texts.sparkSession.sparkContext.broadcast(pair_filter(pairs.filter("pair is not null")))
    edges = texts.mapInArrow(_edges(shared, longest), "lang string, phrase string, n long")
    bucket = F.pmod(F.xxhash64("lang", _first("phrase", str(SHARED_WORDS))), F.lit(BUCKETS)).cast("int")
    edges = edges.withColumn("bucket", bucket).repartition("bucket")
    # An edge, or a shorter run at the end of a piece, flows through the node of each of its beginnings.
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    flow = edges.select("bucket", "lang", "phrase", "n", F.explode(F.sequence(F.lit(1), size)).alias("words"))
    flow = flow.select("bucket", "lang", _first("phrase", "words").alias("phrase"), "words", "n")
    nodes = flow.groupBy("bucket", "lang", "phrase", "words").agg(F.sum("n").alias("n"))
    # Longer phrases are complete within their bucket; the flow of shorter ones comes from many.
    nodes = nodes.filter((F.col("words") < SHARED_WORDS) | (F.col("n") >= least))
    nodes = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return run.materialize(nodes, "phrases"), pairs.filter("pair is null").select("lang", "n")


def _open_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more, without those that only occur within one longer phrase.

    A node that one edge brings or takes all of its flow lies on an unbranched
    path; such paths are compacted to their longest phrases.
    """
    ends = F.explode(F.array(_first("phrase", "words - 1"), _first("phrase", "1 - words"))).alias("phrase")
    most = phrases.filter("words > 2").select("lang", ends, "n").groupBy("lang", "phrase").agg(F.max("n").alias("_most"))
    joined = join_checked(phrases.filter("words > 1"), most, ["lang", "phrase"], "left")
    return joined.filter(F.col("_most").isNull() | (F.col("_most") < F.col("n"))).drop("_most")


def collocations(
    docs: DataFrame,
    top: int = 2000,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are put in lower case (A-Z) and split into pieces at ``.,;:!?`` and
    line ends, and those into words at spaces and tabs.  A phrase has 2 to
    ``longest`` words of one piece and occurs ``a >= least`` times.  Cut in two,
    its parts occur l and r times; with n words in the language its score is
    floor(1000 * a * n / (l * r)), for the cut where that is least (of equal
    ones, the first).  Phrases that never occur outside one longer phrase are
    left out.  Ties rank by a, then by the bytes of the phrase.

    Null texts are empty, a null language counts as ``und``, and repeated rows
    count each time.  Other columns are ignored.  Languages without frequent
    phrases have no rows.  One text is handled whole, at about 100 times its
    size in memory.
    """
    run = RunFolder(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    phrases, totals = count_phrases(docs.select(lang, F.col(text_col).cast("string").alias("text")), longest, least, run)

    cuts = _open_phrases(phrases).withColumnRenamed("n", "a")
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _first("phrase", "cut").alias("left"), _first("phrase", "cut - words").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        counts = phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = join_checked(cuts, counts, ["lang", part], "inner")
    cuts = join_checked(cuts, totals, "lang", "inner")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumn("_over", exact("a") * exact("n") * 1000).withColumn("_under", exact("l") * exact("r"))
    cuts = cuts.withColumn("score", F.expr("_over div _under").cast("long"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    order = Window.partitionBy("lang").orderBy(F.col("w.score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "w.l", "w.r", "n", "w.score")

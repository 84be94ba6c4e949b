"""Align the token ids of two tokenizers on the same texts, and count which ids end together.

One tokenizer is a byte-level vocabulary of the tokenizers library, the other a
sentencepiece model with byte fallback.  Both cut the bytes of a space and the
text.  Tokens are placed by the bytes that they stand for, since the libraries
say where tokens lie only to whole characters.

Neither vocabulary has a token that reaches across the begin of white space, so
texts are cut there, and a worker aligns each distinct stretch once.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import slices
from claimscope.operators.joins import join_checked
from claimscope.sources.store import RunFolder

# Characters of the stretches that a worker remembers; the memory is emptied when there are more.
KNOWN_LETTERS = 4_000_000

# A stretch begins with a space or line feed after other text, and runs up to the next such place.
_STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")

_SPACE_MARK = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and where each list begins (one more entry than lists)."""
    offsets = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, offsets[-1]), offsets


class Aligner:
    """Aligns texts between a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token)
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [self._piece_bytes(p) for p in pieces]
        self.space = self.b.piece_to_id(_SPACE_MARK)
        if any("\n" in p or _SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces) or pieces[self.space] != _SPACE_MARK:
            raise ValueError(f"texts can't be cut at white space for {path_b}")
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in known]) for known in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(pieces)))
        self.written = {mark: np.array([f"{i}{mark}" for i in ids], dtype=object) for mark in ",|;"}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the place of each stretch in what follows
        self.letters = 0
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A and B, pairs, and the first pair's place; -1 tokens if not aligned
        self.pairs = np.zeros(0, np.int64)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(_SPACE_MARK, " ").encode()

    def _ids_a(self, stretches: list[str]) -> list[list[int]]:
        return [c.ids for c in self.a.encode_batch_fast(stretches, add_special_tokens=False)]

    def _ids_b(self, stretches: list[str]) -> list[list[int]]:
        """Ids of each stretch; the model adds the space that each text begins with."""
        found = self.b.encode([s[1:] if s[0] == " " else s for s in stretches], out_type=int, num_threads=1)
        for i, stretch in enumerate(stretches):
            if stretch == " ":
                found[i] = [self.space]
            elif stretch[0] != " ":
                # Before a line feed the added space is a token of its own, and not part of the text.
                del found[i][0]
        return found

    def _learn(self, fresh: list[str]) -> None:
        """Align new stretches, all at once, and remember them."""
        ids_a, ids_b = self._ids_a(fresh), self._ids_b(fresh)
        whole = lambda known, ids: b"".join([known[i] for i in ids])
        text = "".join(fresh).encode()
        if whole(self.bytes_a, chain.from_iterable(ids_a)) != text or whole(self.bytes_b, chain.from_iterable(ids_b)) != text:
            good = [whole(self.bytes_a, a) == whole(self.bytes_b, b) == s.encode() for s, a, b in zip(fresh, ids_a, ids_b, strict=True)]
            bad = [s for s, g in zip(fresh, good, strict=True) if not g]
            if bad:
                self._remember(bad, [""] * len(bad), np.tile([-1, -1, 0, 0], (len(bad), 1)), self.pairs[:0])
                fresh, ids_a, ids_b = (list(compress(x, good)) for x in (fresh, ids_a, ids_b))
        if not fresh:
            return
        a, of_a = _flat(ids_a)
        b, of_b = _flat(ids_b)
        # The tokens' bytes are those of the text, so each token ends where its bytes do.
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)

        # Each group is written as its ids of A, then those of B.
        written = np.empty(len(a) + len(b), dtype=object)
        for own, ids, last, other_last, mark in ((0, a, last_a, last_b, "|"), (1, b, last_b, last_a, ";")):
            closes = np.zeros(len(ids), dtype=bool)
            closes[last] = True
            group = np.cumsum(closes) - closes
            before = np.concatenate([[0], other_last + 1])[group + own]
            written[np.arange(len(ids)) + before] = np.where(closes, self.written[mark][ids], self.written[","][ids])
        written, at = written.tolist(), (of_a + of_b).tolist()
        groups = ["".join(written[i:j]) for i, j in pairwise(at)]
        first_pair = np.searchsorted(last_a, of_a)
        counts = np.stack([np.diff(of_a), np.diff(of_b), np.diff(first_pair), first_pair[:-1]], axis=1)
        self._remember(fresh, groups, counts, (a[last_a] << 32) | b[last_b])

    def _remember(self, stretches: list[str], groups: list[str], counts: np.ndarray, pairs: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches)), strict=True))
        self.letters += sum(map(len, stretches))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts + [0, 0, 0, len(self.pairs)]])
        self.pairs = np.concatenate([self.pairs, pairs])

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of A and B, groups, links, digest of the groups, distinct id pairs and how often each occurs."""
        nothing = (0, 0, 0, 0, "", self.pairs[:0], self.pairs[:0])
        if self.letters > KNOWN_LETTERS:
            self._forget()
        cut = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        fresh = [s for s in dict.fromkeys(chain.from_iterable(cut)) if s not in self.known]
        if fresh:
            self._learn(fresh)
        for stretches in cut:
            places = list(map(self.known.__getitem__, stretches))
            counts = self.counts[places]
            if not places or counts[:, 0].min() < 0:
                yield nothing
                continue
            groups = "".join([self.groups[p] for p in places])[:-1]
            n_a, n_b, n, _ = counts.sum(axis=0).tolist()
            shift = counts[:, 3] - np.cumsum(counts[:, 2]) + counts[:, 2]
            links = self.pairs[np.arange(n) + np.repeat(shift, counts[:, 2])]
            yield n_a, n_b, n, n, hashlib.sha256(groups.encode()).hexdigest(), *np.unique(links, return_counts=True)


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two vocabulary files, kept by the worker process from task to task."""
    return Aligner(path_a, path_b)


def _align(path_a: str, path_b: str):
    """Task function: rows (doc_id, text) to one row a document with its distinct id pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(path_a, path_b)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                columns = list(zip(*own.align_texts(batch.column(1).slice(a, b - a).to_pylist()), strict=True))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a),
                        *[pa.array(c, pa.int64()) for c in columns[:4]],
                        pa.array(columns[4], pa.string()),
                        *[pa.array(c, pa.list_(pa.int64())) for c in columns[5:]],
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"],
                )

    return run


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Token alignment by document, and the table of id pairs that link the two vocabularies.

    Byte offsets at which a token of A and one of B both end cut the tokens into
    groups, and link the two tokens there.  The first table has one row per row
    of ``docs``: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links to
    the id of A that the id of B is linked with most often in all texts, ties
    included), count_sum (how often each link's pair of ids is linked in all
    texts, summed over the links) and groups_sha256 (of the groups' ids, written
    ``a1,a2|b1;a3|b2,b3``).  The second has id_a, id_b, links and best.

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows count as often as they
    occur; other columns are ignored.  One text is handled whole, at about 30
    times its size in memory.
    """
    run = RunFolder(docs.sparkSession)
    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, counts array<long>"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    aligned = texts.mapInArrow(_align(path_a, path_b), f"doc_id {id_type}, {fields}")
    aligned = run.materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")

    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "counts")).alias("link"))
    links = links.select("_row", F.col("link.pairs").alias("pair"), F.col("link.counts").alias("n"))
    pairs = run.materialize(links.groupBy("pair").agg(F.sum("n").alias("links")), "pairs")
    id_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = pairs.groupBy(id_b.alias("id_b")).agg(F.max("links").alias("most"))
    pairs = join_checked(pairs.withColumn("id_b", id_b), most, "id_b", "inner")
    pairs = pairs.select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    sums = join_checked(links, pairs, "pair", "inner").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("links")).alias("count_sum"),
    )
    by_document = aligned.drop("pairs", "counts").join(sums, "_row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
    vocabulary = pairs.select(F.shiftright("pair", 32).alias("id_a"), id_b.alias("id_b"), "links", "best")
    return by_document, vocabulary

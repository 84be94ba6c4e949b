"""Pack tokenised examples into training sequences under several limits at once.

A sequence holds at most so many tokens, so many segments and so many tokens
that bear loss.  Sequences are filled one at a time: of the examples that fit,
the next is the one whose demands point most in the direction of the room left
(the largest dot product).  A gap that no example fits is filled by cutting
one.  Every task packs the examples it reads, a bounded number at a time, so no
row is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimscope.llm.token_ids import encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


# Examples waiting to be placed; the choice is made among so many.
WAITING = 2048

# A gap of at most this many tokens is left as padding instead of cutting an example.
LEAST_CUT = 8

_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class _Packer:
    """Examples that wait, and how many tokens of each are left to place."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.doc_ids: list[int] = []
        self.ids: list[np.ndarray] = []
        self.total = np.zeros(0, dtype=np.int64)
        self.bearing = np.zeros(0, dtype=np.int64)  # tokens with loss; they are an example's last ones
        self.left = np.zeros(0, dtype=np.int64)

    def add(self, doc_ids: list[int], ids: list[np.ndarray], prompts: np.ndarray) -> None:
        """``prompts``: how many tokens at the beginning of each example bear no loss."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.doc_ids += doc_ids
        self.ids += ids
        self.total = np.concatenate([self.total, sizes])
        self.bearing = np.concatenate([self.bearing, sizes - prompts])
        self.left = np.concatenate([self.left, sizes])

    def _choose(self, room: np.ndarray, empty: bool) -> tuple[int, int]:
        """The example to place next and how many of its tokens; 0 if the sequence should end."""
        most = self.limits
        loss = np.minimum(self.left, self.bearing)
        fits = (self.left > 0) & (self.left <= room[0]) & (loss <= room[2])
        longest = int(np.argmax(self.left))
        if fits.any() and not (empty and self.left[longest] >= most.tokens):
            # Demands and room as shares of the limits; each example takes one segment.
            score = self.left * (room[0] / most.tokens**2) + loss * (room[2] / most.loss_tokens**2)
            i = int(np.argmax(np.where(fits, score, -1.0)))
            return i, int(self.left[i])
        if not empty and room[0] <= LEAST_CUT:
            return longest, 0
        prompt = int(self.left[longest] - loss[longest])
        return longest, int(min(room[0], self.left[longest], prompt + room[2]))

    def _fill(self) -> list[tuple]:
        """The pieces of one sequence."""
        most, picks = self.limits, []
        room = np.array([most.tokens, most.segments, most.loss_tokens])
        while room[0] and room[1]:
            i, length = self._choose(room, not picks)
            if not length:
                break
            prompt = max(0, int(self.left[i] - self.bearing[i]))
            room -= [length, 1, length - min(length, prompt)]
            self.left[i] -= length
            picks.append([i, length])
        used = most.tokens - int(room[0])
        if room[0] > LEAST_CUT:
            # Far from full: cut to a power of two, which needs no padding; the rest waits on.
            over = used - (1 << (used.bit_length() - 1))
            while over:
                i, length = picks.pop()
                back = min(length, over)
                self.left[i] += back
                over -= back
                if length > back:
                    picks.append([i, length - back])
        return self._pieces(picks)

    def _pieces(self, picks: list[list[int]]) -> list[tuple]:
        out, offset = [], 0
        ahead: dict[int, int] = {}  # tokens of an example that later picks of this sequence hold
        for i, length in reversed(picks):
            ahead[i] = ahead.get(i, 0) + length
        for i, length in picks:
            start = int(self.total[i] - self.left[i]) - ahead[i]
            ahead[i] -= length
            crc = zlib.crc32(self.ids[i][start : start + length])
            out.append((self.doc_ids[i], start, length, crc, int(self.total[i]), self.sequence, offset))
            offset += length
        self.sequence += 1
        return out

    def pack(self, waiting: int) -> list[tuple]:
        """Pieces of as many sequences as it takes until at most ``waiting`` examples are left."""
        out = []
        while np.count_nonzero(self.left) > waiting:
            out += self._fill()
        keep = np.flatnonzero(self.left)
        self.doc_ids, self.ids = [self.doc_ids[i] for i in keep], [self.ids[i] for i in keep]
        self.total, self.bearing, self.left = self.total[keep], self.bearing[keep], self.left[keep]
        return out


def _encoded(vocabulary: str, end_id: int, batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[np.ndarray], np.ndarray]]:
    """Ids of the examples of a batch, each with its end id, and the tokens of their prompts."""
    tokens = encoder(vocabulary)
    doc_ids = batch.column(0).to_pylist()
    for first, ids, offsets in tokens.encode_slices(batch.column(1)):
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        n = len(offsets) - 1
        examples = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        prompts = np.zeros(n, dtype=np.int64)
        if batch.num_columns > 2:
            before, places = tokens.encode(batch.column(2).slice(first, n))
            prompts = np.diff(places)
            examples = [np.concatenate([before[places[i] : places[i + 1]].astype("<u4"), e]) for i, e in enumerate(examples)]
        yield doc_ids[first : first + n], examples, prompts


def pack_examples(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Cut and place every example; one row per piece.

    Returns doc_id, start (tokens of the example before the piece), length,
    ids_crc32 (of the piece's ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (tokens of the sequence before the piece).  An
    example is the ids of ``prompt_col``, if given, which bear no loss, those of
    ``text_col``, and ``end_id``.  A null or empty text has the end id only.
    A sequence misses its token limit by at most LEAST_CUT, or holds a power of
    two of tokens.  Repeated rows are packed each time they occur; other columns
    of ``docs`` are ignored; an empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = _Packer(limits, TaskContext.get().partitionId() << 33)

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces, strict=True) if pieces else [[]] * len(_NAMES)
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=_NAMES)

        for batch in batches:
            for examples in _encoded(vocabulary, end_id, batch):
                packer.add(*examples)
                yield batch_of(packer.pack(WAITING))
        yield batch_of(packer.pack(0))

    chosen = docs.select(id_col, *[docs[c].cast("string") for c in (text_col, prompt_col) if c])
    return chosen.mapInArrow(run, ", ".join(f"{c} long" for c in _NAMES))

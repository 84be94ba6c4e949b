"""Token ids of Arrow text columns, with each distinct word encoded once.

Some tokenizers drop white space, never join what it separates, and ignore case,
so the ids of a text are those of its words, in order.  Words recur: a worker
process keeps the ids of those it has seen, found by a 64-bit hash.  Only new
words go through the tokenizers library.  With any other vocabulary file, whole
texts do.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimscope.llm.words import slices, text_bytes, word_hashes, word_spans

# Distinct words a worker remembers; the memory is emptied when it is full.
KNOWN_WORDS = 1_000_000

# The steps before the vocabulary with which words can be encoded apart, as files of the tokenizers library state them.
_WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
# What tells a text that may hold one of its special tokens.
_SPECIAL = "<|"

# Words that normalisation leaves as they are: lower-case, precomposed letters.  Punctuation after
# them (but for an apostrophe, which may belong to letters) is a piece of its own.
_LETTERS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write a byte: printable ones as they are, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + n for n, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_path(file_name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def encodes_words_apart(path: str) -> bool:
    """Whether a text's ids are those of its words with this vocabulary file."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = all(_SPECIAL in token["content"] for token in stated["added_tokens"])
    return special and all(stated[step] == value for step, value in _WORD_STEPS.items())


class TokenEncoder:
    """Encodes text columns with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A file may ask for texts to be cut or filled up to some length.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = encodes_words_apart(path)
        self.model = self.tokenizer.model
        self.marks = functools.lru_cache(10_000)(self.plain)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.place = np.zeros(0, dtype=np.int64)  # of each hash in starts and sizes
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def plain(self, text: str) -> np.ndarray:
        """Ids of one text, straight from the library."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words; plain letters skip the steps that would leave them unchanged."""
        ids, ends = array("I"), array("q")
        for word in words:
            if m := _LETTERS(word.lower()):
                letters, mark = m.groups()
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids.extend([t.id for t in self.model.tokenize(letters)])
                if mark:
                    ids.extend(self.marks(mark).tolist())
            else:
                ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            ends.append(len(ids))
        sizes = np.diff(np.array(ends), prepend=0)
        self.place = np.concatenate([self.place, len(self.sizes) + np.arange(len(sizes))])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.uint32)])
        self.hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(self.hashes, kind="stable")  # two sorted runs, which this merges
        self.hashes, self.place = self.hashes[order], self.place[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of sorted hashes, and which of them are known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.place[at], self.hashes[at] == hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, and the offsets of each text; null counts as empty."""
        if not self.by_words:
            return self._encode_some_plainly(texts, np.ones(len(texts), bool))
        # Special tokens are told apart by case: texts that may hold one are encoded as they are.
        odd = pc.fill_null(pc.match_substring(texts, _SPECIAL), False)
        if pc.any(odd).as_py():
            return self._encode_some_plainly(texts, odd.to_numpy(zero_copy_only=False))
        data, offsets = text_bytes(texts)
        starts, ends, first = word_spans(data, offsets)
        coded = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
        hashes, index = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(hashes)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        hashes, index = hashes[order], rank[index]
        at, found = self._find(hashes)
        if not found.all():
            if len(self.hashes) + np.count_nonzero(~found) > KNOWN_WORDS:
                self._forget()
                found[:] = False
            where = np.zeros(len(hashes), dtype=np.int64)
            where[index[::-1]] = np.arange(len(index))[::-1]
            new = np.flatnonzero(~found)
            text = data.tobytes()
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            self._learn(hashes[new], [text[a:b].decode() for a, b in spans])
            at, _ = self._find(hashes)
        sizes = self.sizes[at][index]
        before = np.concatenate([[0], np.cumsum(sizes)])
        shift = self.starts[at][index] - before[:-1]
        ids = self.ids[np.arange(before[-1]) + np.repeat(shift, sizes)]
        return ids, before[first]

    def _encode_some_plainly(self, texts: pa.Array, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = iter(())
        if not plain.all():
            ids, offsets = self.encode(texts.filter(pa.array(~plain)))
            rest = (ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))
        parts = [self.plain(texts[i].as_py() or "") if p else next(rest) for i, p in enumerate(plain)]
        return np.concatenate([*parts, np.zeros(0, np.uint32)]), np.cumsum([0, *map(len, parts)])

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, offsets) for row ranges of bounded text size."""
        for a, b in slices(texts):
            yield a, *self.encode(texts.slice(a, b - a))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a vocabulary file, kept by the worker process from task to task."""
    return TokenEncoder(path)

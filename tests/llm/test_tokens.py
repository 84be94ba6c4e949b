"""Token ids, their files and packed sequences: exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimscope.llm.id_files import pack_ids, read_id_files, unpack_ids, write_id_files
from claimscope.llm.packing import Limits, pack_examples
from claimscope.llm.token_ids import TokenEncoder, tokenizer_path

ENCODER = TokenEncoder(tokenizer_path())
CASED = TokenEncoder(tokenizer_path("byte_bpe_50k.json"))  # keeps case and white space
TEXTS = [None, "", "It's. 'tis, a.b , c", "a\n\nb  Élan ça! É", "x<|endoftext|>y <|ENDOFTEXT|>", "İ K ß 12ab***", "word " * 5000]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text(alphabet="aBé.,'! \x1f́ <|"), st.none()), max_size=5))
def test_words_encoded_apart_equal_the_library(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == ENCODER.plain(text or "").tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text(alphabet="aBé.,'! \n"), st.none()), max_size=5))
def test_other_vocabularies_encode_whole_texts(texts):
    ids, offsets = CASED.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        want = CASED.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[offsets[i] : offsets[i + 1]].tolist() == want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_words_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert unpack_ids(pack_ids(values), len(values)).tolist() == values.tolist()


def _ids(end: int) -> dict[int, np.ndarray]:
    return {i: np.append(ENCODER.plain(t or ""), end).astype("<u4") for i, t in enumerate(TEXTS)}


def test_id_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 0) for i, t in reversed(list(enumerate(TEXTS)))], "doc_id long, text string, start int")
    write_id_files(docs, str(tmp_path / "ids"), tokenizer_path(), end_id=2)
    want, start = [], 0
    for i, ids in _ids(2).items():
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_id_files(spark, str(tmp_path / "ids")).collect())) == want
    odd = spark.createDataFrame([(5, "a b"), (None, "c"), (5, "a b"), (None, None)], "doc_id long, text string")
    write_id_files(odd, str(tmp_path / "odd"), tokenizer_path(), end_id=2)
    got = sorted(read_id_files(spark, str(tmp_path / "odd")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, 5, 5] and sorted(r["n_tokens"] for r in got) == [1, 2, 3, 3]
    write_id_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path(), end_id=2)
    assert read_id_files(spark, str(tmp_path / "none")).count() == 0


def test_pieces_hold_each_id_once_within_the_limits(spark):
    limits = Limits(tokens=256, segments=3, loss_tokens=200)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = pack_examples(docs.coalesce(1), tokenizer_path(), end_id=1, limits=limits).toPandas()
    for i, ids in _ids(1).items():
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        used = int(sequence.length.sum())
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert len(sequence) <= 3 and used <= 200 and used & (used - 1) == 0


def test_prompts_bear_no_loss(spark):
    docs = spark.createDataFrame([(i, "a " * 300, "b " * 30) for i in range(8)], "doc_id long, prompt string, text string")
    few = Limits(tokens=1024, segments=8, loss_tokens=40)
    pieces = pack_examples(docs.coalesce(1), tokenizer_path(), 1, few, prompt_col="prompt").toPandas()
    loss = (pieces.start + pieces.length).clip(lower=300) - pieces.start.clip(lower=300)
    assert loss.groupby(pieces.sequence_id).sum().max() <= 40
    assert pieces.length.sum() == 8 * 331

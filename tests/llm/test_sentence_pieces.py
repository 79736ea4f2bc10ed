import os
import random
from itertools import cycle, islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pricewright.llm.queries import encode_documents, read_corpus_table
from pricewright.llm.sentence_pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)
from pricewright.llm.viterbi import BpeSegmenter, UnigramSegmenter
from tests.llm.corpus import prose
from tests.support import collect_sorted_rows, collect_column


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary(model_file)


def make_synthetic_unigram_model() -> ModelProto:
    """Build a unigram model of short a/b strings with random scores and no byte fallback."""
    rng, model = random.Random(0), ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    strings = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab", repeat=length)
    ]
    for piece in ["▁", *strings, *(f"▁{text}" for text in strings[:6])]:
        model.pieces.add(piece=piece, score=-rng.randrange(64, 512) / 64)
    return model


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" \nthearin.é1▁", max_size=80), min_size=1, max_size=5)
)
def test_token_ids_match_sentencepiece(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert vocabulary.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_token_ids_match_sentencepiece():
    model_file = make_synthetic_unigram_model().SerializeToString()
    texts = [
        *(prose(seed, 30, "aabbz") for seed in range(40)),
        "zz",
        "",
        "z",
        prose(0, 900, "ab").replace(" ", ""),
    ]
    expected = SentencePieceProcessor(model_proto=model_file).encode(texts)
    assert Vocabulary(model_file).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("kind", [UnigramSegmenter, BpeSegmenter])
def test_segmenter_streams_pieces_from_unbounded_input(kind):
    segmenter = kind({"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "bc": -2.0})
    assert list(islice(segmenter.segment(cycle("abc")), 1000)) == ["ab", "c"] * 500


def test_tie_breaking_matches_sentencepiece(vocabulary, library):
    texts = [" " * length + "x" for length in range(70)] + ["a" * 41, "=" * 77]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_texts_round_trip(table, library):
    texts = [
        None,
        "",
        " ",
        "two  spaces\r\n\t\0",
        "😀 𝔘 <s>",
        "twice",
        "twice",
        prose(1, 50_000),
        "x" * 20_000,
    ]
    encoded = encode_pieces(
        table("text string, n_tokens string", *((text, "old") for text in texts))
    )
    expected = [None if text is None else library.encode(text) for text in texts]
    assert collect_sorted_rows(encoded, "token_ids", "n_tokens", "round_trips") == [
        (ids, len(ids or []), True) for ids in expected
    ]
    assert (
        collect_column(
            decode_pieces(encoded.withColumn("text", encoded.n_tokens)), "text"
        )
        == texts
    )


def test_literal_whitespace_marker_fails_round_trip_check(table):
    assert collect_column(
        encode_pieces(table("text string", "a▁b")), "round_trips"
    ) == [False]


def test_decodes_edge_case_token_ids(table, library):
    hello_ids = library.encode("Hello")
    incomplete_utf8_id = library.piece_to_id("<0xC3>")
    token_lists = [
        [1, *hello_ids, 2],
        [None],
        [-1],
        [32_000],
        [incomplete_utf8_id],
        [],
        None,
    ]
    decoded = decode_pieces(
        table("token_ids array<int>", *((ids,) for ids in token_lists))
    )
    assert collect_column(decoded, "text") == [
        "Hello",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "�",
        "",
        None,
    ]


def test_empty_table(table):
    assert decode_pieces(encode_pieces(table("text string"))).collect() == []


def test_rejects_unsupported_model_type(table, tmp_path):
    model = make_synthetic_unigram_model()
    model.trainer_spec.model_type = model.trainer_spec.WORD
    (tmp_path / "word.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unigram and byte-pair"):
        encode_pieces(table("text string"), tmp_path / "word.model")


def test_corpus_token_ids_match_sentencepiece(spark, small_dir, library):
    texts = collect_column(read_corpus_table(spark, small_dir, "documents"), "text")
    encoded = collect_sorted_rows(
        encode_documents(spark, small_dir), "token_ids", "round_trips"
    )
    assert encoded == [(ids, True) for ids in library.encode(texts)]

"""Viterbi encoding matches the SentencePiece library's token IDs for BPE and unigram models."""

import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from funnelhouse.llm.piece_model import PieceModel
from funnelhouse.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from funnelhouse.llm.queries import PIECE_MODEL
from funnelhouse.llm.words import WordEncodingCache
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    tokenizer_file,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\r",
    "the",
    "ing",
    "a",
    "aa",
    "--",
    "==",
    "é",
    "漢",
    "😀",
    "▁",
    "12",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def bpe():
    model_proto = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


def make_unigram_model_file(pieces, remove_extra_whitespaces=False, model_type=1):
    """Build a serialized SentencePiece model from synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in pieces.items()),
    ]
    options = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x20, remove_extra_whitespaces])
    )
    return b"".join(entries) + options


def encode(model, texts, **cache_options):
    cache = WordEncodingCache(model.encode_words, **cache_options)
    batches = texts[: len(texts) // 2], texts[len(texts) // 2 :]
    return pa.concat_arrays(
        [cache.encode(model.words(pa.array(batch, pa.string()))) for batch in batches]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(TEXTS)
def test_bpe_encode_and_decode_match_sentencepiece(bpe, texts):
    model, reference = bpe
    ids = encode(model, texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    decoded = [text.decode() for text in model.decode(ids).to_pylist()]
    assert decoded == [reference.decode(row) for row in ids.to_pylist()]


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_unigram_ids_match_sentencepiece_with_ties_and_unknown_characters(
    squeezes_spaces,
):
    rng = random.Random(3)
    subwords = (
        "".join(p) for n in range(1, 5) for p in itertools.product("abc", repeat=n)
    )
    pieces = ["▁", *(prefix + text for text in subwords for prefix in ("", "▁", "c▁"))]
    scores = {
        p: -rng.randint(1, 6) for p in pieces if len(p) == 1 or rng.random() < 0.5
    }
    model_proto = make_unigram_model_file(scores, squeezes_spaces)
    texts = [
        "".join(rng.choices("aaabbbccc  xñ", k=rng.randrange(40))) for _ in range(400)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode(PieceModel(model_proto), texts, max_bytes=0).to_pylist() == expected


def test_rejects_word_level_model():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(make_unigram_model_file({"a": -1}, model_type=3))


def test_edge_case_rows_and_long_texts_round_trip_losslessly(spark, bpe):
    rows = with_edge_case_rows(["Hello,  world ", generate_text(1, 600_000)])
    model = load_piece_model(spark, tokenizer_file(PIECE_MODEL))
    encoded_df = encode_pieces(documents(spark, rows), model)
    expected = [(doc_id, tuple(bpe[1].encode(text or ""))) for doc_id, text in rows]
    actual = [
        (doc_id, tuple(ids), *rest) for doc_id, ids, *rest in collect_tuples(encoded_df)
    ]
    assert_same_rows(
        actual, [(doc_id, ids, True, len(ids)) for doc_id, ids in expected]
    )
    assert_same_rows(
        collect_tuples(decode_pieces(encoded_df, model)),
        [(i, text or "") for i, text in rows],
    )

    assert (
        collect_tuples(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )
    assert encode_pieces(documents(spark, ["a▁b"]), model).first().lossless is False
    edge_case_ids_df = spark.sql(
        "VALUES (1, array(1, 2)), (2, NULL), (3, array(NULL, 99999)), (4, array(258))"
    ).toDF("doc_id", "piece_ids")
    decoded = sorted(collect_tuples(decode_pieces(edge_case_ids_df, model)))
    assert decoded == [(1, ""), (2, ""), (3, "⁇  ⁇ "), (4, "�")]

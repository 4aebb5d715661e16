"""Test rebuilt SentencePiece models for parity with the sentencepiece library."""

import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from soundshelf.llm.piece_model import BPE, UNIGRAM, PieceType, PieceModel
from soundshelf.llm.queries import PIECE_MODEL, sentence_piece_ids
from soundshelf.llm.sentence_pieces import TextNormalizer, decode_pieces, encode_pieces
from soundshelf.llm.tokenizing import Encoder, TokenizerSpec
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    tokenizer_file,
)
from tests.tables import read_rows

FRAGMENTS = [
    *"abcté.,  \n▁\u00a0ﬁ日\U0001f3bb",
    "the",
    "<s>",
    "<0x41>",
    "<tag>",
    " " * 7,
]
MODELS = ["given", "unigram", "unigram with bytes", "bpe", "normalising unigram"]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def get_model_bytes(name: str) -> bytes:
    """Return the serialized protobuf for the provided model or a small synthetic one."""
    if name == "given":
        return Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    rng = random.Random(0)
    byte_fallback = "bytes" in name
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [("<tag>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [
        *"▁abcthefi.<>s",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "th",
        "he",
        "the",
        "▁the",
        "c.",
    ]
    pieces += [(text, -rng.uniform(2, 9), PieceType.NORMAL) for text in normal_pieces]
    normalizer = b""
    if "normalising" in name:
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
    return (
        b"".join(
            field(1, field(1, t.encode()) + field(2, s) + field(3, k))
            for t, s, k in pieces
        )
        + field(
            2, field(3, BPE if name == "bpe" else UNIGRAM) + field(35, byte_fallback)
        )
        + field(
            3,
            normalizer
            + field(3, name != "bpe")
            + field(4, not byte_fallback)
            + field(5, 1),
        )
    )


@cache
def codecs(name: str) -> tuple[TextNormalizer, Encoder, SentencePieceProcessor]:
    model = PieceModel.parse(get_model_bytes(name))
    encoder = Encoder(TokenizerSpec(model.tokenizer().to_str(), model.cuts()))
    return (
        TextNormalizer(model),
        encoder,
        SentencePieceProcessor(model_proto=get_model_bytes(name)),
    )


def assert_parity(name: str, texts: list[str]) -> None:
    normalizer, encoder, reference = codecs(name)
    encoded = encoder.encode(
        normalizer.prepare(pa.array(texts, pa.string()))
    ).to_binary()
    expected = [reference.encode(text) for text in texts]
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == expected
    assert normalizer.restore(encoded).to_pylist() == [
        reference.decode(ids) or "" for ids in expected
    ]


@pytest.mark.parametrize("name", MODELS)
def test_parity_on_edge_case_texts_and_repeated_spaces(name):
    assert_parity(
        name, [*filter(None, EDGE_CASE_TEXTS), *(f"a{' ' * n}the" for n in range(70))]
    )


@pytest.mark.parametrize("name", MODELS)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=3)
)
def test_parity_on_generated_texts(name, texts):
    assert_parity(name, texts)


def test_parsed_pieces_match_reference():
    reference = codecs("given")[2]
    expected = [
        (reference.id_to_piece(n), reference.get_score(n))
        for n in range(len(reference))
    ]
    assert [
        piece[:2] for piece in PieceModel.parse(get_model_bytes("given")).pieces
    ] == expected


def test_rejects_truncated_and_unsupported_models():
    with pytest.raises(ValueError, match="cut short"):
        PieceModel.parse(get_model_bytes("bpe")[:-3])
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel.parse(field(2, field(3, 4)))


def test_encode_decode_round_trip(spark):
    rows, path = make_edge_case_rows(), tokenizer_file(PIECE_MODEL)
    rows += [rows[-2], (None, "no id")]
    encoded = encode_pieces(documents(spark, rows), path, verify=True).cache()
    expected = [(id_, True, "▁" not in (text or "")) for id_, text in rows]
    assert_same_rows(encoded.drop("ids"), expected)
    texts = [(id_, (text or "").replace("▁", " ")) for id_, text in rows]
    assert_same_rows(decode_pieces(encoded, path), texts)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_decodes_null_ids_control_pieces_and_invalid_bytes(spark):
    reference = codecs("given")[2]
    ids = [1, *reference.encode("so far"), reference.piece_to_id("<0xFF>"), 2]
    rows = [(1, None), (2, struct.pack(f"<{len(ids)}I", *ids))]
    encoded = create_small_df(spark, rows, "doc_id long, ids binary")
    actual = decode_pieces(encoded, tokenizer_file(PIECE_MODEL))
    assert_same_rows(actual, [(1, ""), (2, "so far\ufffd")])


def test_parity_on_sample_documents(spark, small_dir):
    reference = codecs("given")[2]
    docs = read_rows(small_dir, "documents")
    actual = collect_rows(
        sentence_piece_ids(spark, small_dir).filter("parity AND round_trip")
    )
    expected = {doc["doc_id"]: reference.encode(doc["text"]) for doc in docs}
    assert {row[0]: unpack_token_ids(row[-1]) for row in actual} == expected

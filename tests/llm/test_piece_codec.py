"""Tests for relational lattice tokenization against the SentencePiece library."""

import struct
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from hazemill.llm.piece_codec import decode, encode
from hazemill.llm.piece_model import load_piece_model
from hazemill.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from tests.support import make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_path(PIECE_MODEL))


def expected_rows(model_path: str, rows: list) -> Counter:
    processor = SentencePieceProcessor(model_file=model_path)
    encoded = (
        (doc_id, processor.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    )
    return Counter(
        (doc_id, tuple(ids), len(ids), lossless) for doc_id, ids, lossless in encoded
    )


def test_bpe_model_ids_match_sentencepiece(spark, model):
    pieces = model.pieces["piece"].to_pylist()
    texts = [
        "".join(Random(n).choices(pieces[: 100 << n % 9], k=25)) for n in range(400)
    ]
    texts += ["".join(Random(n).choices("aaenst", k=40)) for n in range(100)]
    texts += [
        f"{char * size}x{char * size}" for char in " -=a*\r" for size in range(1, 40)
    ]
    rows = [*enumerate([*texts, "the ▁mark", "𓀀\U0010ffff"]), *make_edge_case_rows()]
    encoded_df = encode(documents(spark, rows), model, frequent_words=500)
    assert to_multiset(encoded_df) == expected_rows(tokenizer_path(PIECE_MODEL), rows)


def test_unigram_model_ids_match_sentencepiece(spark, tmp_path):
    def serialize_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return serialize_field(
            0x0A, serialize_field(0x0A, text.encode()) + score_and_type
        )

    # Synthetic model: unknown, byte and normal pieces, with byte fallback and whitespace preserved.
    rng = Random(0)
    subwords = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(150)}
    )
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(subword, -rng.uniform(1, 9), 1)
        for subword in ["▁", "▁a", "▁cd", *subwords]
    ]
    path = tmp_path / "unigram.model"
    options = serialize_field(0x12, b"\x18\x01\x98\x02\x01") + serialize_field(
        0x1A, b"\x20\0"
    )
    path.write_bytes(b"".join(pieces) + options)

    rows = [
        (n, " é".join("".join(rng.sample("abcd", 4)) for _ in range(5)))
        for n in range(50)
    ]
    encoded_df = encode(documents(spark, rows), load_piece_model(str(path)))
    assert to_multiset(encoded_df) == expected_rows(str(path), rows)


def test_round_trip_preserves_very_long_words(spark, model):
    rows = [(1, "né" * 20_000), (2, " " * 3000), (3, " x\n"), (4, "")]
    decoded_df = decode(encode(documents(spark, rows), model), model)
    assert to_multiset(
        decoded_df.filter("lossless").select("doc_id", "text")
    ) == Counter(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    letter_id = model.first_byte_id + ord("a")
    invalid_byte_id = model.first_byte_id + 0xFF
    rows = [
        (0, None),
        (1, []),
        (2, [1, letter_id, None, -7, 10**6, 2]),
        (3, [invalid_byte_id]),
    ]
    decoded_df = decode(make_df(spark, "n int, ids array<int>", rows), model).orderBy(
        "n"
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "a", "�"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    assert to_multiset(encode(documents(spark, rows), model)) == Counter(
        (1, (), 0, True) for _ in rows
    )

"""Test unigram encoding against exhaustive search and SentencePiece, and test decoding with round trips."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tastemill.llm.double_array import DoubleArray
from tastemill.llm.unigram import UnigramModel, decode_documents, encode_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

BYTE_PIECES = [bytes([byte]) for byte in range(256)]
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.sets(st.text("abé\0", min_size=1, max_size=5)), st.text("abé\0c", min_size=1))
def test_trie_finds_every_key_at_every_position(keys, text):
    entries = {key.encode(): i for i, key in enumerate(sorted(keys))}
    data = text.encode()
    matches = DoubleArray.build(entries).walk(
        np.frombuffer(data, np.uint8), np.arange(len(data)) < len(data) - 1
    )
    actual = {
        (end + 1 - length, end + 1, value)
        for length, ends, values in matches
        for end, value in zip(ends, values)
    }
    spans = (
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    )
    assert actual == {
        (start, end, entries[data[start:end]])
        for start, end in spans
        if data[start:end] in entries
    }


@deterministic_settings
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.floats(-9, -1), min_size=1
    ),
    st.text("ab é", max_size=9),
)
def test_encoding_finds_highest_scoring_segmentation(pieces, text):
    def compute_best_score(suffix):
        candidates = (
            [(suffix[0], min(pieces.values()) - 10), *pieces.items()] if suffix else []
        )
        return max(
            (
                score + compute_best_score(suffix[len(piece) :])
                for piece, score in candidates
                if suffix.startswith(piece)
            ),
            default=0,
        )

    model = UnigramModel.of([*pieces, *BYTE_PIECES], [*pieces.values(), *[0] * 256])
    ids = model.encode(pa.array([text]))
    assert model.scores[ids[0].as_py()].sum() == pytest.approx(
        compute_best_score(text and "▁" + text.replace(" ", "▁"))
    )
    assert model.decode(ids).to_pylist() == [text]


def build_reference_encoder(model: UnigramModel) -> SentencePieceProcessor:
    """Build a SentencePiece unigram encoder from a protobuf containing the model's pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_pieces = {0: (b"<unk>", 2), 1: (b"<s>", 3), 2: (b"</s>", 3)}
    special_pieces |= {
        token_id: (b"<0x%02X>" % byte, 6)
        for byte, token_id in enumerate(model.byte_ids)
    }
    proto = []
    for token_id, surface in enumerate(model.surfaces.to_pylist()):
        piece, piece_type = special_pieces.get(
            token_id, (surface.replace(b" ", "▁".encode()), 1)
        )
        score = struct.pack("<f", model.scores[token_id] if piece_type == 1 else 0)
        proto.append(
            encode_field(
                1, encode_field(1, piece) + b"\x15" + score + bytes([0x18, piece_type])
            )
        )
    byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x18\x01\x20\x00")
    return SentencePieceProcessor(
        model_proto=b"".join(proto) + byte_fallback_spec + keep_whitespace_spec
    )


def test_encoding_matches_sentencepiece_on_real_vocabulary(unigram):
    texts = [generate_text(seed, 25) for seed in range(200)] + [
        "Tabs\tand\r\nbreaks;\r 😀 𝔘 日本語 3.14",
        "a  b   c",
    ]
    actual = unigram.encode(pa.array(texts)).to_pylist()
    expected = build_reference_encoder(unigram).encode(texts, num_threads=1)
    assert [unigram.scores[ids].sum() for ids in actual] == pytest.approx(
        [unigram.scores[ids].sum() for ids in expected]
    )
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.98
    )


@deterministic_settings
@given(st.lists(st.none() | st.text() | st.text(" ▁<s>0x\n")))
def test_arbitrary_text_round_trips(unigram, texts):
    assert (
        unigram.decode(unigram.encode(pa.array(["skipped", *texts])[1:])).to_pylist()
        == texts
    )


def test_edge_case_documents_round_trip_through_spark(spark, unigram):
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, make_edge_case_documents())), unigram
    )
    assert_same_rows(decode_documents(encoded_df, unigram), make_edge_case_documents())
    assert all(
        ok and n_tokens == len(ids or ())
        for _, n_tokens, ids, ok in collect_rows(encoded_df)
    )
    assert (
        collect_rows(
            decode_documents(
                encode_documents(documents(spark, []), unigram, verify=False), unigram
            )
        )
        == []
    )


def test_decoding_handles_special_tokens_invalid_ids_and_partial_utf8(unigram):
    hello_ids = unigram.encode(pa.array(["Hello"]))[0].as_py()
    lead_byte_id = int(unigram.byte_ids[0xC3])
    ids = pa.array(
        [[1, *hello_ids, 2], [*hello_ids, 0, -5, 10**6, None], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    assert unigram.decode(ids).to_pylist() == ["Hello", "Hello" + " ⁇ " * 4, "�"]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="256 bytes"):
        UnigramModel.of(["a"], [-1.0])

"""Vectorized word splitting and hashing on the UTF-8 bytes of text batches, without per-word Python objects."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    GOLDEN,
    from_binary,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes or list elements per kernel call. This bounds memory usage regardless of batch size.
SLICE_SIZE = 1 << 20
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_SIZE`` bytes or list elements, never splitting an individual value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        run_start_mask(
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_SIZE
        )
    )
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def map_column(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, column: Column | str
) -> Column:
    """Apply ``kernel`` to slices of ``column`` in an Arrow UDF, marked nondeterministic to avoid re-evaluation."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(batch_slice)
            for batch in batches
            for batch_slice in iter_slices(batch)
        )

    return apply_kernel.asNondeterministic()(column)


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lanes = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix_hash(
        (lanes[starts] & BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_lanes)
    byte_offsets = 8 * concat_ranges(1, n_extra_lanes)
    tail_lanes = lanes[starts[span_idx] + byte_offsets] & BYTE_MASKS.take(
        lengths[span_idx] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes, span_idx, mix_hash(tail_lanes - byte_offsets.view(np.uint64) * GOLDEN)
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Different odd bases give independent hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= base
        combined += hashes[shift : shift + n_windows]
    return mix_hash(combined)


class Words(NamedTuple):
    """Words of a text batch as spans of ``data``. Text i has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets, appending a newline to each text so words never cross text boundaries."""
    empty, newline = (pa.scalar(value, texts.type) for value in ("", "\n"))
    return from_binary(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
    )


def words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Extract words as contiguous runs of bytes where ``word_mask`` is true."""
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace without normalization. Null text yields no words."""
    data, offsets = text_bytes(texts)
    return words_from_mask(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def split_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase alphanumeric words so comparisons ignore case, punctuation and whitespace."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    # Outside ASCII, Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F) are delimiters.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return words_from_mask(data, offsets, word_mask)

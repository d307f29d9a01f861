"""NumPy helpers for ragged arrays: sequences stored in one flat array, with ``offsets`` marking where each starts."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. With few duplicates, sorting is faster than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def find_matching_indices(
    keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe indices and key indices of all pairs of equal values. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lower_bounds = np.searchsorted(keys, probes)
    probe_indices = np.flatnonzero(keys.take(lower_bounds, mode="clip") == probes)
    match_counts = (
        np.searchsorted(keys, probes[probe_indices], "right")
        - lower_bounds[probe_indices]
    )
    return np.repeat(probe_indices, match_counts), concat_ranges(
        lower_bounds[probe_indices], match_counts
    )


def pad_sequences(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``pad_width`` zeros before, between and after the sequences. Return the array and new start offsets."""
    starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
    padded = np.zeros(len(values) + pad_width * len(offsets), values.dtype)
    padded[concat_ranges(starts, np.diff(offsets))] = values
    return padded, starts


def timestep_indices(offsets: np.ndarray, backward: bool = False) -> list[np.ndarray]:
    """Return the flat element indices at each timestep, for all sequences long enough to reach it.

    Sequences are ordered longest first, so the active ones are always a prefix of those at the previous timestep.
    This allows a batched recurrence without padding.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts, stride = (
        (offsets[1:][order] - 1, -1) if backward else (offsets[:-1][order], 1)
    )
    return [
        starts[:batch_size] + stride * step
        for step, batch_size in enumerate(batch_sizes)
    ]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each sequence to an Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow string or binary column. Nulls become empty sequences."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(
    values: pa.Array | np.ndarray,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Convert each sequence to an Arrow list, or to null where ``null_mask`` is true."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def to_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()

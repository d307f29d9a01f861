"""Serialize NumPy arrays to compressed binary values so that a matrix block is shuffled as a single small row."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def pack(**arrays: np.ndarray) -> bytes:
    """Serialize named 1-D arrays, which may differ in length, to a compressed Arrow IPC stream."""
    row = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize the output of ``pack`` into read-only arrays."""
    row = pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {
        name: row[name].values.to_numpy(zero_copy_only=False)
        for name in row.column_names
    }


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted dictionary of distinct values and each input value's index into it."""
    dictionary, indices = np.unique(values, return_inverse=True)
    return dictionary, downcast_unsigned(indices)


def compress(values: np.ndarray) -> bytes:
    """Compress values using byte stream splitting, since only the high-order bytes compress well."""
    byte_planes = values.reshape(-1, 1).view(np.uint8).T
    return pack(
        **{
            str(byte_index): np.ascontiguousarray(plane)
            for byte_index, plane in enumerate(byte_planes)
        }
    )


def decompress(value: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Decode the output of ``compress`` into a 1-D array of ``dtype``."""
    return np.column_stack(list(unpack(value).values())).view(dtype).ravel()


def pack_by_tile(
    row_tiles: pa.ListArray, encode: Callable = np.ndarray.tobytes, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Group each array's rows by their destination tiles in ``row_tiles`` and encode them (raw bytes by default)."""
    tiles = row_tiles.flatten().to_numpy()
    order = np.argsort(tiles, kind="stable")
    tiles, offsets = np.unique(tiles[order], return_index=True)
    rows_by_tile = np.split(
        row_tiles.value_parent_indices().to_numpy()[order], offsets[1:]
    )
    payloads = {
        name: [encode(values.take(rows, axis=0)) for rows in rows_by_tile]
        for name, values in arrays.items()
    }
    return pa.record_batch({"tile": tiles, **payloads})

"""Rating matrix entries (cells) partitioned into user and item blocks for iterative training.

A join would shuffle one vector per rating on every iteration. Instead, ratings are packed once, at a few bytes each,
and each vector is sent once to every block that references it. Partitioning affects only data movement, not results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.packing import (
    dictionary_encode,
    compress,
    decompress,
    downcast_unsigned,
    pack,
    pack_by_tile,
    unpack,
)
from tastemill.functions.vectors import from_matrix, to_matrix
from tastemill.models.factors import SIDES
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.relational import apply_to_tiles, union_all
from tastemill.sources.storage import materialize

PACK_CELLS, MAX_ID_CELLS = 250_000, 1_000_000
# Fewer blocks mean less vector replication. Block size is capped by rating count and by vector elements received.
MIN_BLOCKS = 4
BLOCK_CELLS = 16_000_000
BLOCK_NUMBERS = 40_000_000


@dataclass(frozen=True)
class Batch:
    """A batch of users, or of items, with the same number of ratings.

    Attributes:
        values: for each value column, a matrix with one row per id and one column per rating.
        partners: the opposite side's vector for each rating, in the same layout.
        own: each id's current vector, if provided.
        gram: the Gram matrix (sum of ``p p^T``) of all vectors on the opposite side, if requested.
    """

    values: dict[str, np.ndarray]
    partners: np.ndarray
    own: np.ndarray | None
    gram: np.ndarray | None


@dataclass(frozen=True)
class CellBlocks:
    """Packed ratings as ``side, tile, content`` rows. A pack holds all ratings of its ids; ``tile`` is its block id."""

    packs: DataFrame
    blocks: int
    value_names: tuple[str, ...]
    singles: bool

    @classmethod
    def build(
        cls,
        ratings: DataFrame,
        value_names: tuple[str, ...],
        size: int,
        use_float32: bool = False,
        standalone: bool = True,
    ) -> "CellBlocks | None":
        """Pack ``ratings`` into blocks for vectors of length ``size``, stored in single precision if ``use_float32``.

        Concurrent fits (``standalone=False``) share the available cores, so each uses half as many blocks.
        Returns None if the caller must fall back to joins: empty input, nulls, or a hot key too large for one task.
        """
        has_null = F.exists(
            F.array(*(F.isnull(name) for name in (*USER_ITEM_KEYS, *value_names))),
            lambda is_null: is_null,
        )
        ids = (
            ratings.select(*USER_ITEM_KEYS, has_null)
            .toDF(*SIDES, "has_null")
            .unpivot("has_null", list(SIDES), "side", "id")
        )
        id_stats = ids.groupBy("side", "id").agg(
            F.count("*").alias("cells"), F.max("has_null").alias("has_null")
        )
        max_ids_per_side = F.greatest(
            *(F.count_if(F.col("side") == side) for side in SIDES)
        )
        aggregates = (
            F.sum("cells") / len(SIDES),
            F.max("cells"),
            max_ids_per_side,
            F.max("has_null"),
        )
        num_ratings, max_ratings_per_id, id_count, contains_nulls = id_stats.agg(
            *aggregates
        ).first()
        if not num_ratings or contains_nulls or max_ratings_per_id > MAX_ID_CELLS:
            return None
        max_elements = BLOCK_NUMBERS * (2 if use_float32 else 1)
        block_scale = 1 if standalone else 2
        block_size = (
            BLOCK_CELLS * block_scale
            if id_count * size <= max_elements
            else min(BLOCK_CELLS, max_elements // size)
        )
        num_blocks = max(math.ceil(num_ratings / block_size), MIN_BLOCKS // block_scale)
        num_packs = num_blocks * math.ceil(num_ratings / PACK_CELLS / num_blocks)

        def pack_side(side: str, key: str, partner_key: str) -> DataFrame:
            assigned_df = ratings.select(
                _hash_partition_id(key, num_packs).alias("pack"),
                F.col(key).cast("bigint").alias("id"),
                F.col(partner_key).cast("bigint").alias("partner"),
                _hash_partition_id(partner_key, num_blocks).alias("route"),
                *(F.col(name).cast("double") for name in value_names),
            )
            groups = assigned_df.repartitionById(num_packs, "pack").groupBy("pack")
            packed_df = groups.applyInArrow(
                lambda group: _pack_cells(group, value_names),
                "pack int, content binary",
            )
            return packed_df.select(
                F.lit(side).alias("side"),
                (F.col("pack") % num_blocks).alias("tile"),
                "content",
            )

        return cls(
            materialize(
                union_all(map(pack_side, SIDES, USER_ITEM_KEYS, USER_ITEM_KEYS[::-1]))
            ),
            num_blocks,
            value_names,
            use_float32,
        )

    def routed(self, vectors: DataFrame) -> DataFrame:
        """Add ``routes``, the destination block ids, to ``side, id, features`` vectors; null for ids with no ratings."""

        def extract_routes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for side, arrays in zip(batch["side"], map(unpack, batch["content"])):
                    ids = arrays["ids"]
                    yield pa.record_batch(
                        {
                            "side": pa.repeat(side, len(ids)),
                            "id": ids,
                            "routes": _routes_to_arrow(arrays),
                        }
                    )

        routes_df = self.packs.mapInArrow(
            extract_routes, "side string, id bigint, routes array<int>"
        )
        # Force a sort-merge join: the packs are far smaller than their unpacked rows, so Spark would wrongly broadcast.
        return vectors.join(routes_df.hint("merge"), ["side", "id"], "left")

    def update(
        self,
        side: str,
        partner_vectors: DataFrame,
        kernel: Callable,
        metric_names: tuple[str, ...] = (),
        current_vectors: DataFrame | None = None,
        with_gram: bool = False,
    ) -> DataFrame:
        """Compute new routed vectors for all ids of ``side`` from the opposite side's routed ``partner_vectors``.

        ``kernel`` maps a ``Batch`` to the new vectors, followed by one value per id for each of ``metric_names``.
        Updates chained in one query plan share a single shuffle of the packs.
        """
        sql_type, dtype = (
            ("array<float>", np.float32)
            if self.singles
            else ("array<double>", np.float64)
        )
        value_names = self.value_names
        messages = _route_vectors(
            partner_vectors, "partners", dtype, self.blocks if with_gram else 0
        )
        if current_vectors is not None:
            messages = messages.union(
                _route_vectors(
                    current_vectors.withColumn(
                        "routes", F.array(_hash_partition_id("id", self.blocks))
                    ),
                    "own",
                    dtype,
                )
            )

        def update_block(packs: pa.Table, received: pa.Table) -> pa.Table:
            inputs = *(
                _Inbox.of(received, role, dtype) for role in ("partners", "own")
            ), _sum_gram_matrices(received)
            unpacked = map(unpack, packs["content"])
            return pa.concat_tables(
                _apply_kernel(arrays, value_names, *inputs, kernel, metric_names)
                for arrays in unpacked
            )

        output_fields = [
            "id bigint",
            "routes array<int>",
            f"features {sql_type}",
            *(f"{name} double" for name in metric_names),
        ]
        packs = self.packs.where(F.col("side") == side).drop("side")
        return apply_to_tiles(
            packs, messages, self.blocks, update_block, ", ".join(output_fields)
        ).withColumn("side", F.lit(side))


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(num_partitions)).cast(
        "int"
    )


def _pack_cells(ratings: pa.Table, value_names: tuple[str, ...]) -> pa.Table:
    """Serialize ratings and their ids' routes into one pack, sorting by partner id for better compression."""
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("partner", *value_names)]
    )
    ids, id_indices = dictionary_encode(ratings["id"].to_numpy())
    routes = np.sort(
        pc.unique(
            id_indices.astype(np.int64) << 32 | ratings["route"].to_numpy()
        ).to_numpy()
    )
    arrays = {
        "ids": ids,
        "number": id_indices,
        "partner": ratings["partner"].to_numpy(),
    }
    for name in value_names:
        arrays[f"{name}_levels"], arrays[f"{name}_level"] = dictionary_encode(
            ratings[name].to_numpy()
        )
    content = pack(
        **arrays,
        routes=downcast_unsigned(routes & 0xFFFFFFFF),
        route_counts=downcast_unsigned(np.bincount(routes >> 32)),
    )
    return pa.table({"pack": ratings["pack"][:1], "content": [content]})


def _routes_to_arrow(arrays: dict[str, np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum(arrays["route_counts"], dtype=np.int64)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, arrays["routes"].astype(np.int32))


def _route_vectors(
    vectors: DataFrame, role: str, dtype: type, num_gram_tiles: int = 0
) -> DataFrame:
    """Emit one message per batch of ``vectors`` and destination ``tile``, plus the batch's Gram matrix if requested."""

    def encode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"]).astype(dtype, copy=False)
            messages = pack_by_tile(
                batch["routes"], compress, ids=batch["id"].to_numpy(), features=features
            )
            yield messages.append_column("role", pa.repeat(role, messages.num_rows))
            if num_gram_tiles:
                features_f64, tiles = features.astype(np.float64), np.arange(
                    num_gram_tiles, dtype=np.int32
                )
                gram_columns = (
                    [value] * num_gram_tiles
                    for value in (b"", compress(features_f64.T @ features_f64), "gram")
                )
                yield pa.record_batch(
                    [tiles, *gram_columns], [*messages.column_names, "role"]
                )

    input_df = vectors.select(F.col("id").cast("bigint"), "features", "routes")
    return input_df.mapInArrow(
        encode_messages, "tile int, ids binary, features binary, role string"
    )


def _decode_payloads(
    messages: pa.Table, role: str, column: str, dtype: type
) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(pc.equal(messages["role"], role).to_numpy())
    return (decompress(messages[column][row], dtype) for row in rows)


def _sum_gram_matrices(messages: pa.Table) -> np.ndarray | None:
    partial_sums = list(_decode_payloads(messages, "gram", "features", np.float64))
    return (
        sum(partial_sums).reshape(math.isqrt(len(partial_sums[0])), -1)
        if partial_sums
        else None
    )


@dataclass(frozen=True)
class _Inbox:
    """Lookup table of the vectors received by a block, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table, role: str, dtype: type) -> "_Inbox | None":
        id_batches = list(_decode_payloads(messages, role, "ids", np.int64))
        if not id_batches:
            return None
        ids = np.sort(np.concatenate(id_batches))
        vectors = None
        for batch_ids, payload in zip(
            id_batches, _decode_payloads(messages, role, "features", dtype)
        ):
            if vectors is None:
                vectors = np.empty((len(ids), len(payload) // len(batch_ids)), dtype)
            vectors[np.searchsorted(ids, batch_ids)] = payload.reshape(
                len(batch_ids), -1
            )
        return cls(ids, vectors)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.vectors.take(np.searchsorted(self.ids, ids), axis=0)


def _apply_kernel(
    arrays: dict,
    value_names: tuple,
    partner_vectors: _Inbox,
    current_vectors: _Inbox | None,
    gram: np.ndarray | None,
    kernel: Callable,
    metric_names: tuple,
) -> pa.Table:
    """Apply ``kernel`` to the ids in one pack, batched by rating count."""
    ids = arrays["ids"]
    counts = np.bincount(arrays["number"])
    order = np.argsort(arrays["number"], kind="stable")
    offsets = np.cumsum(counts) - counts
    vectors = partner_vectors[arrays["partner"]]
    values = {
        name: arrays[f"{name}_levels"][arrays[f"{name}_level"]] for name in value_names
    }
    features = np.empty((len(ids), vectors.shape[1]))
    metrics = np.empty((len(metric_names), len(ids)))
    for count in np.unique(counts):
        rows = np.flatnonzero(counts == count)
        rating_indices = order[offsets[rows, None] + np.arange(count)]
        batch_values = {name: column[rating_indices] for name, column in values.items()}
        features[rows], *batch_metrics = kernel(
            Batch(
                batch_values,
                vectors.take(rating_indices, axis=0),
                current_vectors and current_vectors[ids[rows]],
                gram,
            )
        )
        metrics[:, rows] = np.reshape(batch_metrics, (len(metric_names), len(rows)))
    columns = {
        "id": ids,
        "routes": _routes_to_arrow(arrays),
        "features": from_matrix(features, vectors.dtype),
    }
    return pa.table(columns | dict(zip(metric_names, metrics)))

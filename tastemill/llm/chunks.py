"""Compute corpus-wide word n-gram statistics without exploding to one row per n-gram or broadcasting.

Texts are shuffled once into chunks of bounded size. Each chunk sends its n-gram data to the shards that own the
hashes, packed into one row per shard, and receives one byte per n-gram in response. N-grams are deduplicated within
each chunk, so even a passage shared by a third of the corpus does not become a hot key.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import from_binary, run_start_mask, to_binary

MIN_CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 128 << 20
MAX_TASK_BYTES = 1 << 30
# Target bytes of text per chunk-to-shard row, to amortize the per-row overhead.
_MESSAGE_TEXT_BYTES = 128
_ROW_BYTES = 16


@dataclass(frozen=True)
class Chunks:
    """Rows split into ``count`` chunks by a ``chunk`` id, with as many shards. Both are spread over ``tasks`` tasks.

    Each row represents ``times`` identical rows. This is 1 unless duplicates were ``merged``, which happens when the
    exact duplicates of a single row, including its id, would exceed the chunk size.
    """

    rows: DataFrame
    count: int
    tasks: int
    merged: bool

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        row_hash: Column,
        sizes: DataFrame,
        chunk_bytes: int | None = None,
    ) -> "Chunks":
        """Assign the rows of ``df`` to chunks by content hash, so that task retries are deterministic.

        ``sizes`` holds the hash input columns and the text ``size`` of each row. A task needs memory of about twenty
        times ``chunk_bytes`` or its longest text. ``chunk_bytes`` defaults to 4 MB for up to 140 GB of text, then
        grows with the square root of the corpus size, up to 128 MB. It never affects results.
        """
        spark = df.sparkSession
        size = F.zeroifnull("size") + _ROW_BYTES
        sizes_by_hash = sizes.groupBy(row_hash).agg(
            F.sum(size).alias("size"), F.max(size).alias("once")
        )
        total, dup_bytes = (
            value or 0
            for value in sizes_by_hash.selectExpr(
                "sum(size)", "max(size - once)"
            ).first()
        )
        chunk_bytes = chunk_bytes or min(
            max(math.isqrt(_MESSAGE_TEXT_BYTES * total), MIN_CHUNK_BYTES),
            MAX_CHUNK_BYTES,
        )
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = max(
            spark.sparkContext.defaultParallelism,
            partitions,
            math.ceil(total / MAX_TASK_BYTES),
        )
        count = tasks * max(1, math.ceil(total / chunk_bytes / tasks))
        merged = dup_bytes > chunk_bytes
        counted = (
            df.groupBy(*df.columns).count()
            if merged
            else df.withColumn("count", F.lit(1).cast("long"))
        )
        chunked = counted.withColumnRenamed("count", "times").withColumn(
            "chunk", F.pmod(row_hash, count).cast("int")
        )
        return cls(chunked, count, tasks, merged)

    def chunk_of(self, row_hash: Column) -> Column:
        """Return the chunk id for a row hash."""
        return F.pmod(row_hash, self.count).cast("int")

    def _placed(self, df: DataFrame, key: str) -> DataFrame:
        return df.repartitionById(self.tasks, F.col(key))

    def visit(
        self, kernel: Callable[..., pa.Table], schema: str, **side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``kernel`` to each chunk, passing that chunk's rows of each side input as a keyword argument.

        Calls within the same query plan reuse one shuffle of the texts.
        """
        chunks = self._placed(self.rows, "chunk").groupBy("chunk")
        if not side_inputs:
            return chunks.applyInArrow(lambda rows: kernel(rows), schema)
        names = list(side_inputs)

        def apply_kernel(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return kernel(
                rows,
                **{
                    name: side_rows.filter(pc.equal(side_rows["note"], name))
                    for name in names
                },
            )

        tagged_dfs = (
            df.withColumn("note", F.lit(name)) for name, df in side_inputs.items()
        )
        side_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        return chunks.cogroup(
            self._placed(side_df, "chunk").groupBy("chunk")
        ).applyInArrow(apply_kernel, schema)

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, Mapping[str, np.ndarray]]],
        fields: Mapping[str, type],
        response_fn: Callable[..., np.ndarray],
        **side_inputs: DataFrame,
    ) -> DataFrame:
        """Query the shards and return their responses as a side input for ``visit``, read with ``decode_responses``.

        ``request_fn`` is a kernel that returns ascending 64-bit hashes and one value per hash for each of ``fields``.
        Only the fields are shuffled. ``response_fn`` receives them from all chunks as keyword arguments and returns
        one byte per entry.
        """
        num_shards = self.count

        def send(rows: pa.Table, **side_tables: pa.Table) -> pa.Table:
            hashes, values = request_fn(rows, **side_tables)
            shards = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
            starts = np.flatnonzero(run_start_mask(shards))
            offsets = np.append(starts, len(shards))
            packed = {
                name: to_binary(values[name].astype(dtype), offsets)
                for name, dtype in fields.items()
            }
            return pa.table(
                {
                    "chunk": pa.repeat(rows["chunk"][0], len(starts)),
                    "shard": shards[starts],
                    **packed,
                }
            )

        def respond(shard_rows: pa.Table) -> pa.Table:
            values, offsets = zip(
                *(
                    from_binary(shard_rows[name], dtype)
                    for name, dtype in fields.items()
                )
            )
            responses = response_fn(**dict(zip(fields, values))).astype(np.uint8)
            return shard_rows.select(["chunk", "shard"]).append_column(
                "answers", to_binary(responses, offsets[0])
            )

        requests = self.visit(
            send,
            ", ".join(["chunk int, shard int", *(f"{name} binary" for name in fields)]),
            **side_inputs,
        )
        by_shard = self._placed(requests, "shard").groupBy("shard")
        return self._placed(
            by_shard.applyInArrow(respond, "chunk int, shard int, answers binary"),
            "chunk",
        )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Unpack a chunk's shard responses into an array in request order."""
    return from_binary(responses.sort_by("shard")["answers"])[0]

"""Maximum inner product search between two tables of dense vectors, without materializing their cross join.

``queries`` has the columns ``query, vector, wanted`` and ``candidates`` has ``candidate, vector``. A search
returns ``query, candidate, score`` rows for the caller to rank, as a query may get a few more than ``wanted``.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.relational import (
    apply_to_tiles,
    get_latest_per_key,
    ensure_min_partitions,
    spread,
    top_n_per_group,
)
from tastemill.operators.vector_blocks import (
    MATCH_SCHEMA,
    MATCH_OR_QUERY_SCHEMA,
    PROBE_SCHEMA,
    search_norm_buckets,
    best_of_stops,
    blocks,
    find_matches,
    bucket_by_norm,
    raise_floors,
    unpack_candidates,
)
from tastemill.operators.vector_clusters import ClusterMetadata, cluster
from tastemill.sources.storage import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)

log = logging.getLogger(__name__)

# 8 MB of doubles, which is below Spark's default broadcast join threshold.
MAX_BROADCAST_NUMBERS = 1_000_000
TILE_ROWS = 50_000


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Return the exact top ``wanted`` candidates per query, breaking ties by the smaller ID.

    ``size`` is the vector dimension. A small candidate set is broadcast in full. Otherwise only the highest-norm
    candidates are broadcast, which resolves every query whose top k cannot include a lower-norm vector. The
    remaining queries use a cluster index: an initial cluster gives a lower bound (``floor``) on the k-th best
    score, and only clusters whose upper bound reaches it are probed.
    """
    max_broadcast_rows = MAX_BROADCAST_NUMBERS // size
    head = candidates.limit(max_broadcast_rows + 1).toArrow()
    if not 0 < head.num_rows <= max_broadcast_rows:
        return _search_with_norm_pruning(queries, candidates, size, max_broadcast_rows)
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        unpack_candidates(head)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_matches(batch, *broadcast_candidates.value)

    return spread(_to_probes(queries), "query").mapInArrow(score_batches, MATCH_SCHEMA)


def likely_matches(
    queries: DataFrame,
    candidates: DataFrame,
    recall: float = 0.97,
    trial_queries: int = 300,
) -> DataFrame:
    """Approximate ``find_top_k_matches`` at the target ``recall``, replacing misses with the next best candidates.

    All scores are exact, but each query probes only its top-ranked clusters. The probe count is calibrated by an
    exact search on a hash-based sample of ``trial_queries`` queries, so the recall holds regardless of the size
    and distribution of the data and of the result lists.
    """
    return _search_cluster_index(
        queries,
        candidates,
        partial(_Index.likely_matches, recall=recall, trial_queries=trial_queries),
    )


def _to_probes(queries: DataFrame) -> DataFrame:
    placeholders = F.lit(-math.inf).alias("floor"), F.lit(-1).cast("bigint").alias(
        "cluster"
    )
    return queries.select(
        "query", "vector", F.col("wanted").cast("bigint"), *placeholders
    )


def _search_with_norm_pruning(
    queries: DataFrame, candidates: DataFrame, size: int, most: int
) -> DataFrame:
    vector = F.col("vector").cast("array<double>")
    squared_norm = dot("vector", "vector", size)
    queries, candidates = (
        df.withColumn("vector", vector) for df in (queries, candidates)
    )
    top_squared_norms = (
        candidates.select(squared_norm.alias("square"))
        .orderBy(F.desc("square"))
        .limit(most + 1)
    )
    cutoff = top_squared_norms.agg(F.min("square")).first()[0] or 0.0
    high_norm_candidates = candidates.where(squared_norm > cutoff).toArrow()
    if not high_norm_candidates.num_rows:
        return _search_cluster_index(queries, candidates, _Index.exact_matches)
    broadcast_buckets = queries.sparkSession.sparkContext.broadcast(
        bucket_by_norm(high_norm_candidates)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_norm_buckets(
                batch, broadcast_buckets.value, math.sqrt(cutoff)
            ).to_batches()

    results = spread(_to_probes(queries), "query").mapInArrow(
        score_batches, MATCH_OR_QUERY_SCHEMA
    )
    results, metrics = materialize_with_metrics(results, unsettled=F.count("wanted"))
    matches = results.where(F.isnull("wanted")).drop("vector", "wanted")
    if not metrics["unsettled"]:
        return matches
    return matches.union(
        _search_cluster_index(
            results.where(F.isnotnull("wanted")), candidates, _Index.exact_matches
        )
    )


def _search_cluster_index(
    queries: DataFrame,
    candidates: DataFrame,
    method: Callable[["_Index", DataFrame], DataFrame],
) -> DataFrame:
    queries, query_metrics = materialize_with_metrics(
        spread(_to_probes(queries), "query"), most=F.max("wanted")
    )
    # Identical vectors tie on score, so at most max(wanted) duplicates of each can appear in a result.
    eligible = top_n_per_group(
        candidates, ["vector"], ["candidate"], query_metrics["most"] or 1
    ).drop("rank")
    candidates, candidate_metrics = materialize_with_metrics(eligible)
    if not (query_metrics["rows"] and candidate_metrics["rows"]):
        return create_local_df(queries.sparkSession, [], MATCH_SCHEMA)
    return method(
        _Index(*cluster(candidates, math.isqrt(candidate_metrics["rows"]))), queries
    )


@dataclass(frozen=True)
class _Index:
    """Inverted file (IVF) index of clustered candidates (``members``) and their cluster metadata (``outline``)."""

    members: DataFrame
    outline: ClusterMetadata

    def exact_matches(self, queries: DataFrame) -> DataFrame:
        bounded_queries = self._visit(
            queries, ClusterMetadata.home, raise_floors, PROBE_SCHEMA
        )
        if self.outline.sizes.max() > TILE_ROWS:
            # A cluster split across tiles yields one lower bound per tile, so keep the highest.
            bounded_queries = get_latest_per_key(bounded_queries, ["query"], ["floor"])
        return self._visit(
            materialize(bounded_queries),
            ClusterMetadata.within_reach,
            best_of_stops,
            MATCH_SCHEMA,
        )

    def likely_matches(
        self, queries: DataFrame, recall: float, trial_queries: int
    ) -> DataFrame:
        probes = self._probes_for(
            queries.orderBy(F.xxhash64("query")).limit(trial_queries), recall
        )
        log.info(
            "Visiting %d of %d clusters for a recall of %.2f",
            probes,
            len(self.outline.sizes),
            recall,
        )
        return self._visit(
            queries,
            partial(ClusterMetadata.most_promising, probes=probes),
            best_of_stops,
            MATCH_SCHEMA,
        )

    def _probes_for(self, sample: DataFrame, recall: float) -> int:
        """Estimate the probe count needed for ``recall`` from the cluster ranks of the sample's exact matches."""
        (sample_batch,) = (
            sample.toArrow().sort_by("query").combine_chunks().to_batches()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_matches(sample_batch, *unpack_candidates(batch))

        scores = self.members.select(
            F.col("cluster").alias("candidate"), "vector"
        ).mapInArrow(score_batches, MATCH_SCHEMA)
        ranked = top_n_per_group(
            scores,
            ["query"],
            [F.desc("score"), "candidate"],
            pc.max(sample_batch["wanted"]).as_py(),
        )
        top_k = ranked.join(sample, "query").where(F.col("rank") <= F.col("wanted"))
        hits = (
            top_k.groupBy("query", "candidate")
            .agg(F.sum(1 / F.col("wanted")).alias("share"))
            .toArrow()
        )
        query_idx = np.searchsorted(sample_batch["query"], hits["query"])
        cluster_idx = np.searchsorted(self.outline.numbers, hits["candidate"])
        cluster_ranks = np.argsort(self.outline.by_promise(sample_batch))[
            query_idx, cluster_idx
        ]
        return (
            int(
                np.quantile(
                    cluster_ranks,
                    recall,
                    method="inverted_cdf",
                    weights=hits["share"].to_numpy(),
                )
            )
            + 1
        )

    def _visit(
        self,
        queries: DataFrame,
        select_clusters: Callable,
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on each query and the clusters that ``select_clusters`` returns for it.

        Nearby clusters share a shard (the ``shelf`` column), and a query is routed once to each shard it needs.
        """
        metadata = self.outline
        shard_ids = self.outline.shelves(TILE_ROWS)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in blocks(batch, len(shard_ids))
            ):
                query_idx, cluster_idx = select_clusters(metadata, block)
                order = np.lexsort((shard_ids[cluster_idx], query_idx))
                query_idx = query_idx[order]
                cluster_idx = cluster_idx[order]
                offsets = np.flatnonzero(
                    np.diff(
                        query_idx * len(shard_ids) + shard_ids[cluster_idx], prepend=-1
                    )
                )
                clusters = pa.ListArray.from_arrays(
                    np.append(offsets, len(query_idx)), metadata.numbers[cluster_idx]
                )
                yield (
                    block.take(query_idx[offsets])
                    .append_column("shelf", pa.array(shard_ids[cluster_idx[offsets]]))
                    .append_column("clusters", clusters)
                    .append_column(
                        "pairs",
                        pa.array(np.add.reduceat(metadata.sizes[cluster_idx], offsets)),
                    )
                )

        def process_tile(tile_queries: pa.Table, members: pa.Table) -> pa.Table:
            probe_lists = tile_queries["clusters"].combine_chunks()
            (query_batch,) = (
                tile_queries.drop_columns(["tile", "clusters"])
                .combine_chunks()
                .to_batches()
            )
            probe_table = pa.table(
                {
                    "cluster": probe_lists.flatten(),
                    "row": probe_lists.value_parent_indices(),
                }
            )
            cluster_ids, rows = (
                probe_table.group_by("cluster", use_threads=False)
                .aggregate([("row", "list")])
                .columns
            )
            groups = (
                members.filter(pc.equal(members["cluster"], cluster_id))
                for cluster_id in cluster_ids
            )
            return kernel(
                query_batch,
                (
                    (idx.values.to_numpy(), group)
                    for idx, group in zip(rows, groups)
                    if group.num_rows
                ),
            )

        routed = ensure_min_partitions(queries).mapInArrow(
            route_queries,
            f"{PROBE_SCHEMA}, shelf long, clusters array<long>, pairs long",
        )
        return apply_to_tiles(*self._tile(routed, shard_ids), process_tile, schema)

    def _tile(
        self, routed: DataFrame, shard_ids: np.ndarray
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the routed queries and the candidates, each with a ``tile`` column, and the number of tiles.

        A shard with many queries or candidates is split into a grid of tiles.
        """
        spark = routed.sparkSession
        shard_sizes = np.bincount(shard_ids, self.outline.sizes)
        shard_loads = sorted(
            routed.groupBy("shelf").agg(F.count("*"), F.sum("pairs")).collect()
        )
        _, total_routed, total_pairs = map(sum, zip(*shard_loads))
        log.info(
            "Scoring %d pairs in %d visits to %d shelves",
            total_pairs,
            total_routed,
            len(shard_loads),
        )
        queries_per_tile = min(
            TILE_ROWS, total_routed / spark.sparkContext.defaultParallelism
        )
        grids = []
        num_tiles = 0
        for shard_id, num_queries, _ in shard_loads:
            num_rows = math.ceil(num_queries / queries_per_tile)
            num_cols = math.ceil(shard_sizes[shard_id] / TILE_ROWS)
            grids.append((shard_id, num_tiles, num_rows, num_cols))
            num_tiles += num_rows * num_cols
        layout = F.broadcast(
            create_local_df(
                spark, grids, "shelf long, first_tile int, rows int, columns int"
            )
        )
        shard_lookup = F.broadcast(
            create_local_df(
                spark, zip(self.outline.numbers, shard_ids), "cluster long, shelf long"
            )
        )

        def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
            grid_df = (
                df.join(layout, "shelf")
                .withColumn("row", row)
                .withColumn("column", column)
            )
            tile = F.expr("first_tile + row * columns + column").alias("tile")
            return grid_df.select(*df.drop("shelf", "pairs").columns, tile)

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        return (
            assign_tiles(
                routed, F.pmod(F.xxhash64("query"), "rows"), explode_range("columns")
            ),
            assign_tiles(
                self.members.join(shard_lookup, "cluster"),
                explode_range("rows"),
                F.pmod(F.xxhash64("candidate"), "columns"),
            ),
            num_tiles,
        )

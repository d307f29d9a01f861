"""Clustering of dense vectors and selection of the clusters to probe for each query."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import TIE_TOLERANCE
from tastemill.functions.vectors import to_matrix
from tastemill.operators.vector_blocks import blocks
from tastemill.sources.storage import materialize

# Centroid quality affects only the cost of a search, not its accuracy guarantees.
_SAMPLE_PER_CLUSTER = 24
_KMEANS_ITERATIONS = 8
_HIGH_NORM_FRACTION = 0.33
# Allow for the limited precision of arccos at angles near 0.
_ANGLE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ClusterMetadata:
    """Cluster statistics sent to every task. The cluster count grows with the square root of the candidate count.

    ``radii`` and ``angles`` hold the maximum distance and angle between each centroid and its members.
    """

    numbers: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    angles: np.ndarray
    longest: np.ndarray
    mean_lengths: np.ndarray

    def shelves(self, capacity: int) -> np.ndarray:
        """Return a shard ID per cluster, grouping nearby clusters up to a total of ``capacity`` members."""
        shard_ids = np.zeros(len(self.sizes), np.int64)
        num_shards = 0
        stack = [np.arange(len(self.sizes))]
        while stack:
            group = stack.pop()
            if len(group) == 1 or self.sizes[group].sum() <= capacity:
                shard_ids[group], num_shards = num_shards, num_shards + 1
            else:
                split_dim = self.centres[group].var(axis=0).argmax()
                stack += np.array_split(
                    group[np.argsort(self.centres[group, split_dim])], 2
                )
        return shard_ids

    def by_promise(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return all cluster indices for each query, sorted by descending estimated score."""
        return np.argsort(-self._typical_scores(queries), axis=1)

    def _typical_scores(self, queries: pa.RecordBatch) -> np.ndarray:
        return (
            to_matrix(queries["vector"])
            @ (_normalize_vectors(self.centres) * self.mean_lengths[:, None]).T
        )

    def most_promising(
        self, queries: pa.RecordBatch, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and cluster indices for each query's top ``probes`` clusters.

        More clusters are included if needed to cover ``wanted`` candidates.
        """
        order = self.by_promise(queries)
        preceding_counts = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        is_needed = preceding_counts < queries["wanted"].to_numpy()[:, None]
        query_idx, ranks = np.nonzero(is_needed | (np.arange(len(self.sizes)) < probes))
        return query_idx, order[query_idx, ranks]

    def home(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return query and cluster indices for each query's best-scoring cluster of sufficient size."""
        scores = self._typical_scores(queries)
        is_large_enough = (
            self.sizes
            >= np.minimum(queries["wanted"].to_numpy(), self.sizes.max())[:, None]
        )
        return np.arange(len(scores)), np.where(
            is_large_enough, scores, -np.inf
        ).argmax(axis=1)

    def within_reach(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return query and cluster indices where the ball and cone upper bounds both reach the query's ``floor``.

        The query's initial ``cluster`` is always included.
        """
        vectors = to_matrix(queries["vector"])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = np.clip(
            _normalize_vectors(vectors) @ _normalize_vectors(self.centres).T, -1, 1
        )
        half_angles = np.minimum(self.angles + _ANGLE_TOLERANCE, np.pi)
        edge_cosines = cosines * np.cos(half_angles) + np.sqrt(
            1 - cosines**2
        ) * np.sin(half_angles)
        cone_bound = (
            norms
            * self.longest
            * np.where(cosines >= np.cos(half_angles), 1, np.maximum(edge_cosines, 0))
        )
        ball_bound = vectors @ self.centres.T + norms * self.radii
        is_initial = self.numbers == queries["cluster"].to_numpy()[:, None]
        return np.nonzero(
            is_initial
            | (
                np.minimum(ball_bound, cone_bound)
                >= queries["floor"].to_numpy()[:, None] - TIE_TOLERANCE
            )
        )


def cluster(candidates: DataFrame, count: int) -> tuple[DataFrame, ClusterMetadata]:
    """Assign a ``cluster`` to each ``candidate, vector`` row and return the rows with the cluster metadata.

    Each vector goes to the nearest of ``count`` k-means centroids fitted on a sample. High-norm vectors form
    separate clusters, as they would otherwise loosen the upper bounds for all other vectors.
    """
    sample_df = candidates.orderBy(F.xxhash64("candidate")).limit(
        _SAMPLE_PER_CLUSTER * count
    )
    sample = to_matrix(sample_df.toArrow()["vector"])
    norm_threshold = (
        np.quantile(np.linalg.norm(sample, axis=1), 1 - _HIGH_NORM_FRACTION)
        + TIE_TOLERANCE
    )
    centroids = np.tile(_fit_kmeans(sample, count), (2, 1))

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            assignments = _find_nearest_centroids(
                vectors, centroids[:count]
            ) + count * (norms > norm_threshold)
            cosines = (
                _normalize_vectors(vectors) * _normalize_vectors(centroids)[assignments]
            ).sum(axis=1)
            member_stats = {
                "distance": np.linalg.norm(vectors - centroids[assignments], axis=1),
                "angle": np.arccos(np.clip(cosines, -1, 1)),
                "length": norms,
            }
            yield pa.record_batch(
                {
                    "candidate": batch["candidate"],
                    "vector": batch["vector"],
                    "cluster": assignments,
                    **member_stats,
                }
            )

    schema = "candidate bigint, vector array<double>, cluster bigint, distance double, angle double, length double"
    members = materialize(candidates.mapInArrow(assign_clusters, schema))
    stats_df = members.groupBy("cluster").agg(
        F.count("*"),
        F.max("distance"),
        F.max("angle"),
        F.max("length"),
        F.avg("length"),
    )
    cluster_ids, *stats = map(np.array, zip(*sorted(stats_df.collect())))
    return members.select("candidate", "vector", "cluster"), ClusterMetadata(
        cluster_ids, centroids[cluster_ids], *stats
    )


def _fit_kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    centroids = sample[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (block @ centroids.T - half_squared_norms).argmax(axis=1)
            for block in blocks(vectors, len(centroids))
        ]
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)

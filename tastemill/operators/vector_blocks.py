"""Executor-side kernels for dense vector search: top-k dot products for a batch of queries.

For each query, ``wanted`` is its k and ``floor`` is its minimum score threshold.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tastemill.functions.scalars import TIE_SCALE, TIE_TOLERANCE
from tastemill.functions.vectors import to_matrix

MATCH_SCHEMA = "query bigint, candidate bigint, score double"
PROBE_SCHEMA = (
    "query bigint, vector array<double>, wanted bigint, floor double, cluster bigint"
)
# For each cluster in a tile: the row indices of the queries that probe it, and its members.
ClusterProbes = Iterable[tuple[np.ndarray, pa.Table]]
# Candidate buckets by descending norm, each holding its maximum norm and the output of ``unpack_candidates``.
NormBuckets = list[tuple[float, np.ndarray, np.ndarray]]
MATCH_OR_QUERY_SCHEMA = f"{MATCH_SCHEMA}, vector array<double>, wanted bigint"

_SCORES_PER_BLOCK = 500_000
_NUM_STRIPES = 128
_FIRST_BUCKET_SIZE = 1024
_NORM_TOLERANCE_FACTOR = 1 + 1e-12


def unpack_candidates(
    candidates: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate ids in ascending order and a matrix with their vectors as columns."""
    sorted_candidates = candidates.sort_by("candidate")
    return sorted_candidates["candidate"].to_numpy(), np.ascontiguousarray(
        to_matrix(sorted_candidates["vector"]).T
    )


def blocks(rows: pa.RecordBatch | np.ndarray, width: int) -> Iterator:
    """Split ``rows`` into blocks whose score matrices, with ``width`` columns, take a few megabytes each."""
    block_size = max(8, _SCORES_PER_BLOCK // width)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def replace_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    """Return ``batch`` with column ``name`` replaced by ``values``."""
    return batch.set_column(batch.schema.get_field_index(name), name, pa.array(values))


def find_matches(
    visits: pa.RecordBatch, ids: np.ndarray, matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k candidates among those that meet its score threshold."""
    for block in blocks(visits, len(ids)):
        limits = block["wanted"].to_numpy(), block["floor"].to_numpy()
        rows, columns, scores, _ = _select_top_k(
            to_matrix(block["vector"]) @ matrix, *limits
        )
        yield pa.record_batch(
            {
                "query": block["query"].take(rows),
                "candidate": ids[columns],
                "score": scores,
            }
        )


def raise_floors(visits: pa.RecordBatch, stops: ClusterProbes) -> pa.Table:
    """Set each query's ``cluster`` to the single cluster it probes and raise ``floor`` to its k-th best score there."""
    top_k, thresholds, cluster_ids = (
        np.array(visits[name]) for name in ("wanted", "floor", "cluster")
    )
    vectors = to_matrix(visits["vector"])
    for query_indices, members in stops:
        cluster_ids[query_indices], (_, matrix) = members["cluster"][
            0
        ].as_py(), unpack_candidates(members)
        for block in blocks(query_indices, members.num_rows):
            rows, _, scores, ranks = _select_top_k(
                vectors[block] @ matrix, top_k[block], thresholds[block]
            )
            is_kth = ranks + 1 == top_k[block[rows]]
            thresholds[block[rows[is_kth]]] = scores[is_kth]
    return pa.table(
        replace_column(
            replace_column(visits, "floor", thresholds), "cluster", cluster_ids
        )
    )


def best_of_stops(visits: pa.RecordBatch, stops: ClusterProbes) -> pa.Table:
    """Return each query's top-k candidates across its probed clusters, raising its threshold as matches accumulate."""
    accumulator = _TopKAccumulator(visits)
    for query_indices, members in stops:
        accumulator.meet(query_indices, *unpack_candidates(members))
        if accumulator.unranked > 2 * accumulator.wanted.sum():
            accumulator.ranked()
    rows, candidates, scores = accumulator.ranked()
    return pa.table(
        {"query": visits["query"].take(rows), "candidate": candidates, "score": scores}
    )


def bucket_by_norm(candidates: pa.Table) -> NormBuckets:
    """Sort candidates by descending norm and split them into buckets that double in size."""
    norms = np.linalg.norm(to_matrix(candidates["vector"]), axis=1)
    order = np.argsort(-norms)
    num_doublings = ((len(norms) - 1) // _FIRST_BUCKET_SIZE).bit_length()
    boundaries = [
        0,
        *(_FIRST_BUCKET_SIZE << step for step in range(num_doublings)),
        len(order),
    ]
    return [
        (norms[order[start]], *unpack_candidates(candidates.take(order[start:stop])))
        for start, stop in pairwise(boundaries)
    ]


def search_norm_buckets(
    visits: pa.RecordBatch, buckets: NormBuckets, max_remaining_norm: float
) -> pa.Table:
    """Return matches for queries fully resolved by ``buckets``, plus the unresolved queries with a null candidate.

    Pruning uses the Cauchy-Schwarz bound: no score exceeds the product of the query and candidate norms.
    ``max_remaining_norm`` is the largest candidate norm outside the buckets.
    """
    accumulator = _TopKAccumulator(visits)
    query_norms = np.linalg.norm(accumulator.vectors, axis=1) * _NORM_TOLERANCE_FACTOR

    def can_prune(max_norm: float) -> np.ndarray:
        return query_norms * max_norm < accumulator.floors - TIE_TOLERANCE

    for max_norm, ids, matrix in buckets:
        accumulator.meet(np.flatnonzero(~can_prune(max_norm)), ids, matrix)
        accumulator.ranked()
    (rows, candidates, scores), is_resolved = accumulator.ranked(), can_prune(
        max_remaining_norm
    )
    matches = pa.table(
        {"query": visits["query"].take(rows), "candidate": candidates, "score": scores}
    )
    unresolved = pa.table(visits.select(["query", "vector", "wanted"])).filter(
        ~is_resolved
    )
    return pa.concat_tables(
        [matches.filter(is_resolved[rows]), unresolved], promote_options="default"
    )


class _TopKAccumulator:
    """Tracks the running top-k candidates for each query in a batch."""

    def __init__(self, visits: pa.RecordBatch):
        self.vectors = to_matrix(visits["vector"])
        self.wanted = visits["wanted"].to_numpy()
        self.floors = np.array(visits["floor"])
        self.unranked = 0
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def meet(
        self, query_indices: np.ndarray, ids: np.ndarray, matrix: np.ndarray
    ) -> None:
        for block in blocks(query_indices, len(ids)):
            rows, columns, scores, _ = _select_top_k(
                self.vectors[block] @ matrix, self.wanted[block], self.floors[block]
            )
            self.found.append((block[rows], ids[columns], scores))
            self.unranked += len(rows)

    def ranked(self) -> tuple[np.ndarray, ...]:
        """Truncate to the top k matches per query and return their row indices, candidate ids and scores.

        A query with k matches has its threshold raised to the k-th best score.
        """
        if self.unranked:
            rows, candidates, scores = map(np.concatenate, zip(*self.found))
            order = np.lexsort((candidates, -np.rint(scores * TIE_SCALE), rows))
            rows, candidates, scores = rows[order], candidates[order], scores[order]
            slots_left = (
                self.wanted[rows]
                - 1
                - (np.arange(len(rows)) - np.searchsorted(rows, rows))
            )
            np.maximum.at(self.floors, rows[slots_left == 0], scores[slots_left == 0])
            self.found, self.unranked = [
                tuple(values[slots_left >= 0] for values in (rows, candidates, scores))
            ], 0
        return self.found[0]


def _select_top_k(
    scores: np.ndarray, top_k: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column, score and zero-based rank of each row's top-k scores that meet its threshold.

    Ties are broken by ascending column index.
    """
    eligible_rows = np.arange(len(scores))
    if np.isfinite(thresholds).any():
        eligible_rows = np.flatnonzero(scores.max(axis=1) >= thresholds - TIE_TOLERANCE)
        scores = scores[eligible_rows]
        top_k = top_k[eligible_rows]
        thresholds = thresholds[eligible_rows]
    # The k-th largest maximum across disjoint column stripes is a cheap lower bound on the k-th best score.
    num_stripes = min(_NUM_STRIPES, scores.shape[1])
    striped = scores[:, : scores.shape[1] // num_stripes * num_stripes].reshape(
        -1, scores.shape[1] // num_stripes, num_stripes
    )
    maxima = np.sort(striped.max(axis=1), axis=1)
    lower_bound = np.where(
        top_k <= num_stripes,
        maxima[np.arange(len(scores)), -np.minimum(top_k, num_stripes)],
        -np.inf,
    )
    lower_bound = np.maximum(lower_bound, thresholds) - TIE_TOLERANCE

    rows, columns = np.divmod(
        np.flatnonzero(scores >= lower_bound[:, None]), scores.shape[1]
    )
    order = np.lexsort((-np.rint(scores[rows, columns] * TIE_SCALE), rows))
    rows, columns = rows[order], columns[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    in_top_k = ranks < top_k[rows]
    return (
        eligible_rows[rows[in_top_k]],
        columns[in_top_k],
        scores[rows[in_top_k], columns[in_top_k]],
        ranks[in_top_k],
    )

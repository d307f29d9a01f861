"""Groups of similar token sets, each stored as the union of its tokens and a token-by-member bit matrix.

A query's overlap with the union is an upper bound on its overlap with any member. That bound prunes queries before
exact similarities are computed (based on the token-group matrix of Li, Yu and Koudas, 2021).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.llm.arrays import (
    distinct,
    from_binary,
    lengths_to_segment_ids,
    concat_ranges,
    to_structs,
)

GROUP_SCHEMA = """
    group_id long, n_members int, smallest long, largest long, probes array<long>,
    body struct<members binary, tokens binary, holders binary>"""
LINKS_SCHEMA = "node long, root long, n_links long"
# Number of bit matrix rows multiplied per batch.
_BATCH_TOKENS = 8192


def build_group(members: pa.Table) -> pa.Table:
    """Build one ``GROUP_SCHEMA`` row from token sets with columns ``node, n_shingles, copies, tokens, n_probes``.

    ``tokens`` may omit tokens unique to a set. Its first ``n_probes`` entries are used to find candidate matches.
    """
    tokens, offsets = from_binary(members["tokens"], np.int64)
    union, token_indices = np.unique(tokens, return_inverse=True)
    membership = np.zeros((len(union), members.num_rows), bool)
    membership[token_indices, lengths_to_segment_ids(np.diff(offsets))] = True
    nodes, sizes, copies = (
        members[name].to_numpy() for name in ("node", "n_shingles", "copies")
    )
    body = to_structs(
        members=pa.array([np.stack([nodes, sizes, copies]).tobytes()]),
        tokens=pa.array([union.tobytes()]),
        holders=pa.array([np.packbits(membership, axis=1).tobytes()]),
    )
    return pa.table(
        {
            "group_id": [nodes.min()],
            "n_members": [np.int32(len(nodes))],
            "smallest": [sizes.min()],
            "largest": [sizes.max()],
            "probes": [
                distinct(
                    tokens[concat_ranges(offsets[:-1], members["n_probes"].to_numpy())]
                )
            ],
            "body": body,
        }
    )


class Group(NamedTuple):
    """The deserialized body of a stored group."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @classmethod
    def read(cls, body: dict[str, bytes]) -> "Group":
        """Create zero-copy views of the buffers serialized by ``build_group``."""
        union = np.frombuffer(body["tokens"], np.int64)
        membership = np.frombuffer(body["holders"], np.uint8).reshape(len(union), -1)
        return cls(
            *np.frombuffer(body["members"], np.int64).reshape(3, -1), union, membership
        )

    def slabs(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the unpacked membership rows for the given indices into ``union``, in batches of bounded size."""
        for start in range(0, len(token_indices), _BATCH_TOKENS):
            packed = self.holders[token_indices[start : start + _BATCH_TOKENS]]
            yield np.unpackbits(packed, axis=1, count=len(self.nodes)).astype(
                np.float32
            )


def match_by_jaccard(queries: Group, target: Group, percent: int) -> np.ndarray:
    """Return a query-by-target boolean matrix of the pairs whose Jaccard similarity is at least ``percent``."""
    matches = np.zeros((len(queries.nodes), len(target.nodes)), bool)
    _, query_idx, target_idx = np.intersect1d(
        queries.union, target.union, assume_unique=True, return_indices=True
    )
    max_overlap = sum(
        block.sum(axis=0).astype(np.int64) for block in queries.slabs(query_idx)
    )
    min_union_size = queries.sizes + np.maximum(target.sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(100 * max_overlap >= percent * min_union_size)
    if len(candidates):
        products = (
            left[:, candidates].T @ right
            for left, right in zip(queries.slabs(query_idx), target.slabs(target_idx))
        )
        overlap = sum(product.astype(np.int64) for product in products)
        matches[candidates] = 100 * overlap >= percent * (
            queries.sizes[candidates, None] + target.sizes - overlap
        )
    return matches


def _summarize_links(queries: Group, target: Group, percent: int) -> np.ndarray:
    """Return each linked member's node, the smallest node in its local component, and its linked document count."""
    matches = match_by_jaccard(queries, target, percent)
    self_pairs = queries.nodes[:, None] == target.nodes
    matches &= ~self_pairs
    adjacency = matches | self_pairs
    sentinel = np.iinfo(np.int64).max
    query_roots, target_roots = queries.nodes, None
    while True:
        new_roots = np.minimum(
            target.nodes,
            np.where(adjacency, query_roots[:, None], sentinel).min(axis=0),
        )
        if np.array_equal(new_roots, target_roots):
            break
        target_roots = new_roots
        query_roots = np.minimum(
            query_roots, np.where(adjacency, new_roots, sentinel).min(axis=1)
        )
    summary = np.stack([queries.nodes, query_roots, matches @ target.copies])
    if not self_pairs.any():
        summary = np.hstack(
            [summary, [target.nodes, target_roots, queries.copies @ matches]]
        )
    return summary[:, summary[2] > 0]


def compare_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs of group bodies. Each pair yields at most one ``LINKS_SCHEMA`` row per member, not one per link."""
    for batch in batches:
        pairs = zip(batch["queries"], batch["target"])
        summary = np.hstack(
            [
                _summarize_links(*(Group.read(body.as_py()) for body in pair), percent)
                for pair in pairs
            ]
        )
        table = pa.table(
            list(map(np.ascontiguousarray, summary)), ["node", "root", "n_links"]
        )
        totals = table.group_by(["node", "root"], use_threads=False).aggregate(
            [("n_links", "sum")]
        )
        yield from totals.rename_columns(table.column_names).to_batches()

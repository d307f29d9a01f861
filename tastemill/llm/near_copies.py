"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix.

1. Deduplicate identical texts into one shingle set. Count and drop shingles unique to one set, and prune sets with
   too many of them to reach the threshold, which eliminates most of a corpus. Collapse any number of matching sets
   that differ only in unique shingles, such as a template with a changing date, into one node.
2. Bucket the nodes by min-hash into groups of bounded size, each stored with the union of its tokens.
3. Generate candidate group pairs by prefix filtering: two sets can only match if they share one of their rarest
   tokens, so only those rows of the matrix are needed. This excludes phrases and passages common across the corpus.
4. For each candidate pair, use the token union as an upper bound on each query's overlap, and compare only the
   qualifying queries with the group's members.

Every step is exact, up to collisions of 64-bit shingle hashes. Links are counted and reduced to spanning stars
inside the task that finds them, so a cluster of duplicates is never materialized as all its pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    distinct,
    mix_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    pad_sequences,
    to_binary,
)
from tastemill.llm.chunks import Chunks, decode_responses
from tastemill.llm.components import connected_components
from tastemill.llm.count_min import estimate_counts
from tastemill.llm.selection import filter_by_keys, text_digest
from tastemill.llm.texts import hash_windows, split_words
from tastemill.llm.token_groups import (
    GROUP_SCHEMA,
    LINKS_SCHEMA,
    build_group,
    compare_groups,
)
from tastemill.operators.relational import join_aggregates, spread
from tastemill.sources.storage import materialize, materialize_with_metrics, release

# Sets with the same min-hash are split into groups with these approximate limits on members and tokens.
GROUP_MEMBERS = 256
GROUP_TOKENS = 1 << 17
# Groups that share a probe token are salted into buckets of about this size, each joined independently.
LANE_GROUPS = 64


def similarity_classes(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each input row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it, including exact duplicates), the ``digest`` of its
    text, and ``is_first``, which is true for the smallest id in a component, with ties broken by smallest digest.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words is one
    shingle; null texts and texts without words have no links. Rows with a null id are linked normally and sort
    last in their component. Other columns are not read. See ``Chunks.deal`` for ``chunk_bytes``.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"Need a width of at least 1 and a percent from 1 to 100, got {width} and {percent}"
        )
    rows = documents.select(
        F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"), "text"
    )
    membership = materialize(
        rows.select("doc_id", "digest", F.octet_length("text").alias("size"))
    )
    chunks = Chunks.deal(rows, F.xxhash64("doc_id", "digest"), membership, chunk_bytes)

    sets = materialize(_build_distinct_shingle_sets(chunks, membership, width, percent))
    nodes = materialize(_build_nodes(sets))
    groups = materialize(_groups(nodes))
    links = materialize(
        _candidate_group_pairs(groups, percent).mapInArrow(
            partial(compare_groups, percent=percent), LINKS_SCHEMA
        )
    )
    release(groups)

    has_shingles = F.col("n_shingles") > 0
    first = F.col("first")
    is_representative = first["doc_id"].eqNullSafe(F.col("doc_id")) & (
        first["digest"] == F.col("digest")
    )
    return join_aggregates(
        membership, _assign_components(sets, nodes, links), "digest"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(has_shingles, first["doc_id"])
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.col("n_links")).otherwise(0).alias("n_links"),
        "digest",
        (~has_shingles | is_representative).alias("is_first"),
    )


def drop_near_copies(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each ``similarity_classes`` component.

    Retained rows are unchanged, and all rows without words are kept. Ties on id and text are broken by the
    remaining columns.
    """
    linked = similarity_classes(documents, width, percent).where(F.col("n_links") > 0)
    key_counts = linked.groupBy("doc_id", "digest", "is_first").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.where(~F.col("is_first") | (F.col("count") > 1)),
        tied=F.count_if("is_first"),
    )
    unique_rows = filter_by_keys(documents, duplicate_keys, metrics["rows"], "anti")
    if not metrics["tied"]:
        return unique_rows
    tied_rows = filter_by_keys(
        documents, duplicate_keys.where("is_first"), metrics["tied"], "semi"
    )
    packed = tied_rows.select(
        "doc_id", text_digest(F.col("text")).alias("digest"), F.struct("*").alias("row")
    )
    deduplicated = packed.groupBy("doc_id", "digest").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


class _Shingles:
    """Shingle sets of the texts assigned to a chunk.

    ``tokens`` holds the distinct shingle hashes. ``holders`` and ``places`` are parallel arrays of set indices and
    token indices that record which set contains which token.
    """

    def __init__(self, rows: pa.Table, owned: pa.Table, width: int):
        self.owned = owned.sort_by("digest")
        texts = rows["text"].take(pc.index_in(self.owned["digest"], rows["digest"]))
        words = split_words(pc.ascii_lower(texts))
        hashes, starts = pad_sequences(words.hashes(), words.offsets, width - 1)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        self.tokens, token_ids = np.unique(
            hash_windows(hashes, width)[concat_ranges(starts, counts)],
            return_inverse=True,
        )
        packed_pairs = distinct(lengths_to_segment_ids(counts) << 32 | token_ids)
        self.holders = packed_pairs >> 32
        self.places = packed_pairs & 0xFFFFFFFF


def _build_distinct_shingle_sets(
    chunks: Chunks, membership: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build one shingle set row per distinct text, computed in one of the chunks that contain the text."""
    row_hash = F.xxhash64("doc_id", "digest")
    owned = membership.groupBy("digest").agg(
        chunks.chunk_of(F.min(row_hash)).alias("chunk"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    rarity = estimate_counts(
        chunks, partial(_tally, width=width), _quantize_counts, owned=owned
    )
    schema = """
        digest binary, copies long, first_id long, node long, n_shingles long, n_probes long, min_hash long,
        tokens binary"""
    sets = chunks.visit(
        partial(_summarize_shingle_sets, width=width, percent=percent),
        schema,
        owned=owned,
        rarity=rarity,
    )

    size = F.col("n_shingles")
    n_shared = F.length("tokens") / 8
    first_id = F.col("first_id")
    is_mergeable = 100 * n_shared >= percent * (2 * size - n_shared)
    merge_key = F.unhex(
        F.sha2(F.concat("tokens", F.format_string("%020d", size).cast("binary")), 256)
    )
    node_key = F.when(is_mergeable & (size > 0), merge_key).otherwise(F.col("digest"))
    sort_key = F.struct(
        first_id.isNull().alias("nameless"), first_id.alias("doc_id"), "digest"
    )
    return sets.withColumns({"likeness": node_key, "first": sort_key})


def _tally(
    rows: pa.Table, owned: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles = _Shingles(rows, owned, width)
    return shingles.tokens, np.bincount(shingles.places)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale. Only a count of 1 maps to 0."""
    return np.minimum(4 * np.log2(counts), 255)


def _summarize_shingle_sets(
    rows: pa.Table, owned: pa.Table, rarity: pa.Table, width: int, percent: int
) -> pa.Table:
    """Return each set's size and, if it has enough to reach the threshold, its shared tokens sorted rarest first."""
    shingles = _Shingles(rows, owned, width)
    n_sets = shingles.owned.num_rows
    freq_levels = decode_responses(rarity)[shingles.places]
    sizes = np.bincount(shingles.holders, minlength=n_sets)
    n_shared = np.bincount(shingles.holders[freq_levels > 0], minlength=n_sets)
    # Prefix filter: a match lacks at most n_probes - 1 of the shared tokens, so it contains one of the first n_probes.
    n_probes = np.where(
        sizes > 0, np.maximum(n_shared + percent * sizes // -100 + 1, 0), 0
    )

    keep_mask = (freq_levels > 0) & (n_probes > 0)[shingles.holders]
    set_ids = shingles.holders[keep_mask]
    tokens = shingles.tokens[shingles.places[keep_mask]]
    offsets = lengths_to_offsets(n_shared * (n_probes > 0))
    candidates = np.flatnonzero(n_probes)
    min_hashes = np.zeros(n_sets, np.uint64)
    second_indices = np.minimum(offsets[candidates] + 1, offsets[candidates + 1] - 1)
    min_hashes[candidates] = (
        mix_hash(tokens[offsets[candidates]]) ^ tokens[second_indices]
    )
    summary_columns = {
        "node": (rows["chunk"][0].as_py() << 32) + np.arange(n_sets),
        "n_shingles": sizes,
        "n_probes": n_probes,
        "min_hash": min_hashes.view(np.int64),
        "tokens": to_binary(
            tokens[np.argsort(set_ids << 8 | freq_levels[keep_mask], kind="stable")],
            offsets,
        ),
    }
    return pa.table(
        {name: shingles.owned[name] for name in ("digest", "copies", "first_id")}
        | summary_columns
    )


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Collapse the sets that may have a link into one node per ``likeness`` key."""
    any_value_aggs = (
        F.any_value(name).alias(name)
        for name in ("n_shingles", "n_probes", "min_hash", "tokens")
    )
    min_aggs = (F.min(name).alias(name) for name in ("node", "first"))
    return (
        sets.where(F.col("n_probes") > 0)
        .groupBy("likeness")
        .agg(F.sum("copies").alias("copies"), *min_aggs, *any_value_aggs)
    )


def _groups(nodes: DataFrame) -> DataFrame:
    n_parts = F.ceil(
        F.greatest(F.count("*") / GROUP_MEMBERS, F.sum("n_shingles") / GROUP_TOKENS)
    )
    with_part_counts = join_aggregates(
        nodes.drop("likeness", "first"),
        nodes.groupBy("min_hash").agg(n_parts.alias("parts")),
        "min_hash",
    )
    members = with_part_counts.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    return (
        spread(members, "min_hash", "part")
        .groupBy("min_hash", "part")
        .applyInArrow(build_group, GROUP_SCHEMA)
    )


def _candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the bodies of all group pairs that may contain a link, as ``queries`` and ``target``."""
    matrix = groups.select(
        F.explode("probes").alias("token"),
        F.struct("group_id", "smallest", "largest").alias("one"),
    )
    shared_tokens = matrix.groupBy("token").count().where(F.col("count") > 1)
    postings = join_aggregates(
        matrix,
        shared_tokens.select(
            "token", F.ceil(F.col("count") / LANE_GROUPS).alias("lanes")
        ),
        "token",
    )
    left = F.col("one")
    right = F.col("other")
    n_salts = F.col("lanes")
    salted = postings.select(
        "token", F.pmod(F.xxhash64(left["group_id"]), n_salts).alias("lane"), left
    )
    replicated = postings.select(
        "token",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
        left.alias("other"),
    )
    max_overlap = F.least(left["largest"], right["largest"])
    passes_size_filter = 100 * max_overlap >= percent * F.greatest(
        left["smallest"], right["smallest"]
    )
    cross_group_pairs = (
        salted.join(replicated, ["token", "lane"])
        .where((left["group_id"] < right["group_id"]) & passes_size_filter)
        .select(
            left["group_id"].alias("query_id"), right["group_id"].alias("target_id")
        )
        .distinct()
    )
    pairs = cross_group_pairs.union(
        groups.where(F.col("n_members") > 1).select("group_id", "group_id")
    )
    bodies = groups.select("group_id", "body")
    return (
        pairs.join(bodies.toDF("query_id", "queries"), "query_id")
        .join(bodies.toDF("target_id", "target"), "target_id")
        .select("queries", "target")
    )


def _assign_components(
    sets: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and the component representative (``first``) for each ``digest``."""
    with_roots = (
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "n_links": F.col("copies") - 1 + F.zeroifnull("n_links"),
            }
        )
    )
    with_representatives = join_aggregates(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )
    return join_aggregates(
        sets,
        with_representatives.select("likeness", "n_links", "leader"),
        "likeness",
        "left",
    ).select(
        "digest",
        "n_shingles",
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        F.coalesce("leader", "first").alias("first"),
    )

"""Find passages within a few word edits of benchmark items, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window of words. Each step emits the
current word, and a random bit determined by that word and the step decides whether to advance. Two walks misaligned
by an edit realign by chance and then stay aligned, so a small edit distance maps to a small Hamming distance.
Each hash table is keyed on a few sampled steps of an embedding, and any window that shares a key with an item is
verified by exact edit distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tastemill.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    pad_sequences,
)
from tastemill.llm.texts import hash_windows

# Each item uses the largest window size that fits, or its own length if it is shorter than all of these.
WINDOW_SIZES = (8, 12, 16, 24, 32, 48, 64)
TABLES_PER_EMBEDDING = 8
SAMPLES_PER_KEY = 4
EMBEDDING_COUNTS = (4, 8, 16, 32, 64, 128, 256)
RECALL_TRIALS = 400
# Approximate number of array elements per batch of windows or candidates.
_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class BenchmarkItems:
    """Benchmark items as a ragged array of word hashes, with the maximum edit distance allowed for each."""

    words: np.ndarray
    offsets: np.ndarray
    max_edits: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each item."""
        return np.diff(self.offsets)


def embed(windows: np.ndarray, hash_multipliers: np.ndarray) -> np.ndarray:
    """Return the flat indices into ``windows`` visited by each walk, with shape (steps, embeddings, windows).

    Each row of ``windows`` ends in a 0 sentinel that stops the walk. ``hash_multipliers`` holds an odd number for each
    step and embedding.
    """
    flat_indices = np.empty((*hash_multipliers.shape, len(windows)), np.intp)
    flat_indices[0] = np.arange(len(windows)) * windows.shape[1]
    for step in range(1, len(hash_multipliers)):
        flat_indices[step] = flat_indices[step - 1] + (
            windows.take(flat_indices[step - 1]) * hash_multipliers[step, :, None] >> 31
        )
    return flat_indices


class WindowIndex:
    """LSH tables for items that share a window size."""

    def __init__(
        self,
        items: BenchmarkItems,
        members: np.ndarray,
        size: int,
        n_embeddings: int,
        seed: int,
    ):
        rng = np.random.default_rng([seed, size])
        self.size = size
        # A walk takes two steps per word on average.
        self.coins = (
            rng.integers(1 << 32, size=(2 * size, n_embeddings), dtype=np.uint32) | 1
        )
        shape = (SAMPLES_PER_KEY, n_embeddings * TABLES_PER_EMBEDDING)
        self.steps = np.sort(rng.integers(2 * size, size=shape), axis=0)
        self.salts = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1

        lengths = items.lengths[members]
        window_counts = -(-lengths // size)
        item_ids = members[lengths_to_segment_ids(window_counts)]
        window_offsets = np.minimum(
            size * concat_ranges(0, window_counts), items.lengths[item_ids] - size
        )
        entries = []
        for batch_indices, keys, positions in self._keys(
            items.words, items.offsets[item_ids] + window_offsets
        ):
            # A key covering fewer than three distinct word positions in the item would cause many false positives.
            is_selective = (positions[-1] < size) & (
                (np.diff(positions, axis=0) > 0).sum(axis=0) >= min(2, size - 1)
            )
            window_ids = batch_indices[is_selective.nonzero()[1]]
            entries.append(
                (
                    keys[is_selective],
                    item_ids[window_ids],
                    window_offsets[window_ids] + positions[0][is_selective],
                )
            )
        keys, item_ids, positions = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = item_ids[order].astype(np.int32)
        self.places = positions[order].astype(np.int32)

        # An edit breaks at most two bigrams, and at least one window has no more than the average number of edits.
        self.least_pairs = (
            size - 1 - 2 * (items.max_edits[members] // (lengths // size)).max()
        )
        bigram_hashes = hash_windows(items.words, 2)[
            concat_ranges(items.offsets[members], lengths - 1)
        ]
        self.known_pairs = np.zeros(64 << len(bigram_hashes).bit_length(), bool)
        self.known_pairs[bigram_hashes % len(self.known_pairs)] = True

    def candidates(self, words: np.ndarray, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return (item, matched word position, implied item start) rows, with positions relative to ``words``."""
        # Skip embedding windows that share too few bigrams with the items to be within the edit limit.
        is_known_bigram = self.known_pairs.take(
            bigram_hashes.view(np.int64) & len(self.known_pairs) - 1
        )
        prefix_sums = lengths_to_offsets(is_known_bigram)
        n_windows = len(words) - self.size
        starts = np.flatnonzero(
            prefix_sums[self.size - 1 : self.size - 1 + n_windows]
            - prefix_sums[:n_windows]
            >= self.least_pairs
        )
        results = [np.zeros((0, 3), np.int64)]
        for batch_starts in _iter_batches(starts, self.size):
            window_hashes = words[
                batch_starts[:, None] + np.arange(self.size)
            ] @ self.coins[: self.size, 0].astype(np.uint64)
            _, unique_indices, inverse_indices = np.unique(
                window_hashes, return_index=True, return_inverse=True
            )
            window_ids, item_ids, positions, item_starts = self._collisions(
                words, batch_starts[unique_indices]
            ).T
            window_indices, match_indices = find_matching_indices(
                window_ids, inverse_indices
            )
            results.append(
                np.column_stack(
                    [
                        item_ids[match_indices],
                        batch_starts[window_indices] + positions[match_indices],
                        batch_starts[window_indices] + item_starts[match_indices],
                    ]
                )
            )
        return np.concatenate(results)

    def _collisions(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sorted (window, item, matched word position, item start) rows, with window-relative positions."""
        results = []
        for batch_indices, keys, positions in self._keys(words, starts):
            probe_indices, entry_indices = find_matching_indices(
                self.keys, keys.ravel()
            )
            match_positions = positions[0].ravel()[probe_indices]
            columns = [
                batch_indices[probe_indices % len(batch_indices)],
                self.owners[entry_indices],
                match_positions,
                match_positions - self.places[entry_indices],
            ]
            results.append(_distinct_rows(np.column_stack(columns), (0, 1, 3)))
        return np.concatenate(results)

    def _keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of window indices, their keys per table, and sampled word positions per sample and table."""
        for batch_indices in _iter_batches(
            np.arange(len(starts)), self.coins.size + 3 * self.steps.size
        ):
            windows = np.zeros((len(batch_indices), self.size + 1), np.uint32)
            windows[:, :-1] = (
                words[starts[batch_indices, None] + np.arange(self.size)] | 1
            )
            flat_indices = embed(windows, self.coins)[
                self.steps, np.arange(self.steps.shape[1]) // TABLES_PER_EMBEDDING
            ]
            keys = (windows.take(flat_indices) * self.salts[:, :, None]).sum(axis=0)
            yield batch_indices, keys, flat_indices - np.arange(len(batch_indices)) * (
                self.size + 1
            )


def build_indexes(
    items: BenchmarkItems, recall: float, seed: int = 0
) -> list[WindowIndex]:
    """Build the smallest index per window size that reaches ``recall`` on copies with the maximum allowed edits.

    Every item also has at least one key, so an exact copy is never missed.
    """
    window_sizes = np.array(
        [
            max((s for s in WINDOW_SIZES if s <= length), default=length)
            for length in items.lengths
        ]
    )
    indexes = []
    for size in np.unique(window_sizes).tolist():
        members = np.flatnonzero(window_sizes == size)
        expected_ids, words, offsets = _sample_edited_copies(
            items, members, np.random.default_rng([seed, size, 1])
        )
        for n_embeddings in EMBEDDING_COUNTS:
            index = WindowIndex(items, members, size, n_embeddings, seed)
            text_ids, matched_ids, _ = search(items, [index], words, offsets).T
            if (expected_ids[text_ids] == matched_ids).sum() >= recall * len(
                expected_ids
            ) and np.isin(members, index.owners).all():
                break
        else:
            raise ValueError(
                f"Windows of {size} words do not reach a recall of {recall}; allow fewer edits"
            )
        indexes.append(index)
    return indexes


def search(
    items: BenchmarkItems,
    indexes: Sequence[WindowIndex],
    word_hashes: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Search for items in texts given as word hashes, and return sorted (text, item, edit distance) rows."""
    words, starts = pad_sequences(word_hashes, offsets, max(WINDOW_SIZES))
    bigram_hashes = hash_windows(words, 2)
    candidates = np.concatenate(
        [
            np.zeros((0, 3), np.int64),
            *(index.candidates(words, bigram_hashes) for index in indexes),
        ]
    )
    candidates[:, 1] = np.searchsorted(starts, candidates[:, 1], "right") - 1
    item_ids, text_ids, item_starts = _distinct_rows(candidates, (0, 1, 2)).T

    lengths = items.lengths[item_ids]
    ends = starts + np.diff(offsets)
    distances = np.zeros(len(item_ids), np.int64)
    for length in np.unique(lengths):
        for batch_indices in _iter_batches(
            np.flatnonzero(lengths == length), 4 * length
        ):
            max_edits = items.max_edits[item_ids[batch_indices]].max()
            region_indices = item_starts[batch_indices, None] + np.arange(
                -max_edits, length + max_edits
            )
            in_bounds = (region_indices >= starts[text_ids[batch_indices], None]) & (
                region_indices < ends[text_ids[batch_indices], None]
            )
            patterns = items.words[
                items.offsets[item_ids[batch_indices], None] + np.arange(length)
            ]
            distances[batch_indices] = infix_distances(
                patterns, words.take(region_indices, mode="clip") * in_bounds
            )
    matches = np.column_stack([text_ids, item_ids, distances])[
        distances <= items.max_edits[item_ids]
    ]
    return _distinct_rows(matches[np.argsort(matches[:, 2])], (0, 1))


def infix_distances(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the minimum Levenshtein distance between each pattern and any substring of its region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(regions), len(columns)), np.int32)
    for word in patterns.T:
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1, costs[:, :-1] + (regions != word[:, None])
        )
        costs[:, 0] += 1
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs.min(axis=1)


def _sample_edited_copies(
    items: BenchmarkItems, members: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample items and apply the maximum allowed number of random substitutions, insertions and deletions to each.

    Short items are oversampled because they have the fewest windows and are the hardest to find.
    """
    sampling_weights = 1.0 / items.lengths[members] ** 2
    sampled_ids = rng.choice(
        members, RECALL_TRIALS, p=sampling_weights / sampling_weights.sum()
    )
    copies = []
    for item_id in sampled_ids:
        words = items.words[
            items.offsets[item_id] : items.offsets[item_id + 1]
        ].tolist()
        for edit_type in rng.integers(3, size=items.max_edits[item_id]):
            position = rng.integers(len(words))
            words[position : position + (edit_type > 0)] = rng.integers(
                1, 1 << 63, size=int(edit_type < 2)
            ).tolist()
        copies.append(np.array(words, np.uint64))
    return (
        sampled_ids,
        np.concatenate(copies),
        lengths_to_offsets([len(copy) for copy in copies]),
    )


def _iter_batches(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _BATCH_CELLS // cells_per_value)
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _distinct_rows(rows: np.ndarray, key_columns: Sequence[int]) -> np.ndarray:
    """Sort and deduplicate rows by ``key_columns``, keeping the first row for each key."""
    rows = rows[np.lexsort([rows[:, column] for column in reversed(key_columns)])]
    return rows[run_start_mask(*(rows[:, column] for column in key_columns))]

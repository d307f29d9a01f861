"""A double-array trie (Aoe, 1989). Each transition is two array reads, so matching vectorizes over text positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import count, groupby
from typing import NamedTuple

import numpy as np


class DoubleArray(NamedTuple):
    """A trie in which state s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``.

    ``value`` is -1 for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        """Build a trie from non-empty keys with non-negative values."""
        occupied, first_free = bytearray(b"\1"), 1
        bases, checks, values = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            last_occupied = occupied.rindex(1)
            occupied.extend(bytes(max(0, last_occupied + 514 - len(occupied))))
            first_free = occupied.index(0, first_free)
            # Earlier free slots are too fragmented to fit several children, so leave them to single-child states.
            start = (
                first_free
                if len(children) == 1
                else max(first_free, last_occupied - 255)
            )
            bases[state] = _find_free_base(occupied, list(children), start)
            for byte, child_keys in children.items():
                child = bases[state] + byte
                occupied[child], checks[child] = 1, state
                queue.append((child, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(bases, 0), to_dense(checks, -1), to_dense(values, -1))

    def walk(
        self, data: np.ndarray, can_extend: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each match length with the inclusive end positions and values of the keys of that length in ``data``.

        A match can only extend to the next byte where ``can_extend`` is true. It must be false for the last byte.
        """
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        for length in count(1):
            if not len(positions):
                return
            next_states = self.base.take(states) + data.take(positions)
            active = np.flatnonzero(self.check.take(next_states) == states)
            positions = positions.take(active)
            states = next_states.take(active)
            values = self.value.take(states)
            matches = np.flatnonzero(values >= 0)
            yield length, positions.take(matches), values.take(matches)
            active = np.flatnonzero(can_extend.take(positions))
            positions = positions.take(active) + 1
            states = states.take(active)


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the lowest base that maps all of the ascending ``labels`` to free slots at or after ``start``."""
    slot = occupied.index(0, max(start, labels[0]))
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.index(0, slot + 1)
    return slot - labels[0]

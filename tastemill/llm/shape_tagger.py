"""Tag text spans with a conditional random field (CRF) over word shape and context features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.arrays import distinct, concat_ranges, run_start_mask
from tastemill.llm.crf import Crf, fit_crf
from tastemill.llm.texts import (
    BYTE_MASKS,
    WHITE_SPACE,
    build_byte_lookup,
    sliding_uint64_view,
    hash_spans,
    lower_ascii,
    text_bytes,
    words_from_mask,
)

_IS_TOKEN_BYTE = ~build_byte_lookup(WHITE_SPACE + b'="!?;*#$%&|<>')
_IS_TRAILING_PUNCTUATION = build_byte_lookup(b".,:")
# Map A-Z to X, digits to d, and a-z and non-ASCII bytes to x. All other bytes map to themselves.
_SHAPES = np.frombuffer(
    re.sub(
        rb"[0-9]",
        b"d",
        re.sub(rb"[A-Z]", b"X", re.sub(rb"[a-z\x80-\xff]", b"x", bytes(range(256)))),
    ),
    np.uint8,
)
_CLASS_BITS = (
    np.array([1 << b"Xxd@_./".find(shape) + 1 for shape in _SHAPES], np.uint8)
    * _IS_TOKEN_BYTE
)
_LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 5, 6, 8, 10, 13, 17, 20, 21, 30], np.arange(31), "right"
).astype(np.uint64)

# Token features and the offsets they are read from, relative to the token being labelled.
FEATURE_TEMPLATES = {
    "shape": (-1, 0, 1),
    "sized_shape": (-1, 0, 1),
    "classes": (0,),
    "word": (-3, -2, -1, 0, 1, 2),
    "head": (0,),
    "opening": (0,),
    "closing": (-1, 0),
}
_CONTEXT_RADIUS = 3
_UNKNOWN, _EDGE = 0, 1


class Span(NamedTuple):
    """A labelled byte range with an exclusive end."""

    start: int
    end: int
    kind: str


class Tokens:
    """Tokens of a text batch as spans of ``data``, excluding trailing punctuation. Each line is one sequence."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = text_bytes(texts)
        _, self.starts, ends, _ = words_from_mask(
            self.data, self.text_offsets, _IS_TOKEN_BYTE.take(self.data)
        )
        last_bytes = self.data[ends - 1]
        self._closing = last_bytes * (
            _IS_TRAILING_PUNCTUATION.take(last_bytes) & (ends - self.starts > 1)
        )
        self.ends = ends - (self._closing > 0)
        self.lines = distinct(
            np.append(
                0, np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
            )
        )

    def traits(self) -> dict[str, np.ndarray]:
        """Return a 64-bit key per token for each feature in ``FEATURE_TEMPLATES``."""
        starts = self.starts
        ends = self.ends
        shapes = _SHAPES.take(self.data)
        lower = lower_ascii(self.data)
        is_run_start = run_start_mask(shapes)
        run_ids = np.cumsum(is_run_start, dtype=np.int64)
        shape_hashes = hash_spans(
            shapes[is_run_start], run_ids[starts] - 1, run_ids[ends - 1]
        )
        class_bits = _CLASS_BITS.take(self.data)
        class_bits[ends] = 0
        length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip")
        return {
            "shape": shape_hashes,
            "sized_shape": shape_hashes + length_buckets,
            "classes": length_buckets << 8 | np.bitwise_or.reduceat(class_bits, starts),
            "word": hash_spans(lower, starts, ends),
            "head": sliding_uint64_view(self.data)[starts]
            & BYTE_MASKS[4] * (ends - starts > 11),
            "opening": self.data[starts - 1].clip(ord(" ")).astype(np.uint64),
            "closing": self._closing.astype(np.uint64),
        }

    def within(self, spans: Sequence[Span]) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and the number of overlapping tokens for each span."""
        first_idx = np.searchsorted(self.ends, [span.start for span in spans], "right")
        return first_idx, np.maximum(
            np.searchsorted(self.starts, [span.end for span in spans]) - first_idx, 0
        )


@dataclass(frozen=True)
class ShapeTagger:
    """A BIO tagger: label 0 is outside any span, ``2k + 1`` begins a span of kind k and ``2k + 2`` continues it."""

    kinds: Sequence[str]
    vocabularies: dict[str, pa.Array]
    crf: Crf

    @classmethod
    def fit(
        cls,
        tokens: Tokens,
        spans: Sequence[Span],
        oversampling: float,
        min_count: int = 6,
    ) -> "ShapeTagger":
        """Train on ``spans`` of ``tokens.data``, which are ``oversampling`` times as frequent as in real text.

        Feature values seen fewer than ``min_count`` times are treated as unknown. Consecutive repeats count once.
        """
        kinds = sorted({span.kind for span in spans})
        labels = np.zeros(len(tokens.starts), np.int64)
        for span, first_idx, count in zip(spans, *tokens.within(spans)):
            labels[first_idx : first_idx + count] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(count) > 0)
            )
        feature_keys = tokens.traits()
        freqs = {
            name: np.unique(keys[run_start_mask(keys)], return_counts=True)
            for name, keys in feature_keys.items()
        }
        vocabularies = {
            name: pa.array(keys[counts >= min_count])
            for name, (keys, counts) in freqs.items()
        }
        features, n_features = _features(tokens, vocabularies)
        crf = fit_crf(features, tokens.lines, labels, (n_features, 2 * len(kinds) + 1))
        label_ids = np.arange(len(crf.transitions))
        is_begin = label_ids % 2 == 1
        kind_differs = (label_ids[:, None] + 1) // 2 != (label_ids + 1) // 2
        crf.transitions[:, is_begin] -= np.log(oversampling)
        crf.transitions[kind_differs & ~is_begin & (label_ids > 0)] = -np.inf
        return cls(kinds, vocabularies, crf)

    def tag(self, tokens: Tokens, excluded_spans: Sequence[Span] = ()) -> list[Span]:
        """Decode the most likely labels into spans, skipping tokens that overlap ``excluded_spans``."""
        labels = self.crf.decode(_features(tokens, self.vocabularies)[0], tokens.lines)
        labels[concat_ranges(*tokens.within(excluded_spans))] = 0
        kinds = (labels + 1) // 2
        is_start = run_start_mask(kinds) | (labels % 2 == 1)
        is_start[tokens.lines[:-1]] = True
        first_idx = np.flatnonzero(is_start & (kinds > 0))
        last_idx = np.flatnonzero(np.roll(is_start, -1) & (kinds > 0))
        names = (self.kinds[kind - 1] for kind in kinds[first_idx])
        return list(
            map(
                Span,
                tokens.starts[first_idx].tolist(),
                tokens.ends[last_idx].tolist(),
                names,
            )
        )


def _features(
    tokens: Tokens, vocabularies: dict[str, pa.Array]
) -> tuple[np.ndarray, int]:
    """Return each token's feature ids, one per template and offset, and the size of the feature space."""
    positions = concat_ranges(
        tokens.lines[:-1] + _CONTEXT_RADIUS * np.arange(1, len(tokens.lines)),
        np.diff(tokens.lines),
    )
    rows, n_features = [], 0
    for name, keys in tokens.traits().items():
        codes = np.full(
            len(keys) + _CONTEXT_RADIUS * len(tokens.lines), _EDGE, np.int32
        )
        codes[positions] = (
            pc.add(pc.index_in(keys, vocabularies[name]), 2)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        for offset in FEATURE_TEMPLATES[name]:
            rows.append(codes.take(positions + offset) + n_features)
            n_features += len(vocabularies[name]) + 2
    return np.stack(rows), n_features

"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018) with byte fallback, and decoding back to text.

Texts are split into segments wherever no piece spans two adjacent bytes, which preserves the best segmentation.
The segments are then deduplicated and searched in one vectorised pass, one byte position at a time.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tastemill.llm.arrays import (
    from_binary,
    timestep_indices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_binary,
    to_lists,
    to_structs,
)
from tastemill.llm.double_array import DoubleArray
from tastemill.llm.texts import map_column

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# A character encoded with byte fallback scores this much below the least likely piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of log ``scores`` and surface bytes by piece id, with the space marker stored as a plain space."""

    trie: DoubleArray
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(
        cls, pieces: Sequence[str | bytes], scores: Sequence[float]
    ) -> "UnigramModel":
        """Build a model from text pieces and all 256 byte pieces (as ``bytes``). Text pieces at -inf are never used."""
        surfaces = [
            p if isinstance(p, bytes) else p.replace(SPACE_MARKER, " ").encode()
            for p in pieces
        ]
        byte_pieces = {
            piece[0]: i for i, piece in enumerate(pieces) if isinstance(piece, bytes)
        }
        if len(byte_pieces) < 256:
            raise ValueError("The vocabulary needs a piece for each of the 256 bytes")
        vocab = {
            surfaces[i]: i
            for i, p in enumerate(pieces)
            if isinstance(p, str) and scores[i] > -np.inf
        }
        byte_ids = np.array([byte_pieces[byte] for byte in range(256)], np.int32)
        # The last score is a sentinel for id -1 (no piece). Only a character's first byte incurs the fallback cost.
        score_table = np.array([*scores, -np.inf])
        min_score = score_table[list(vocab.values())].min(initial=0)
        score_table[byte_ids] = (min_score - FALLBACK_PENALTY) * (
            np.arange(256) >> 6 != 2
        )
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                left << 8 | right
                for piece in vocab
                for left, right in zip(piece, piece[1:])
            ]
        ] = True
        return cls(
            DoubleArray.build(vocab),
            score_table,
            pa.array(surfaces, pa.binary()),
            byte_ids,
            joinable,
        )

    @classmethod
    def load(cls, path: str | None = None) -> "UnigramModel":
        """Load a SentencePiece model with byte fallback, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

        A BPE vocabulary stores merge ranks instead of log probabilities. If all scores are integers, they are treated
        as ranks and converted to log probabilities using Zipf's law. The model's normalisation rules are not applied.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        for piece_id in ids:
            if processor.is_byte(piece_id):
                pieces[piece_id], scores[piece_id] = (
                    bytes.fromhex(pieces[piece_id][3:5]),
                    -np.inf,
                )
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                pieces[piece_id], scores[piece_id] = (
                    UNKNOWN_TEXT * processor.is_unknown(piece_id),
                    -np.inf,
                )
        ranked_ids = np.argsort(-scores, kind="stable")[: np.isfinite(scores).sum()]
        if (scores[ranked_ids] % 1 == 0).all():
            zipf_weights = 1 / np.arange(1, len(ranked_ids) + 1)
            scores[ranked_ids] = np.log(zipf_weights / zipf_weights.sum())
        return cls.of(pieces, scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text's most likely segmentation. Non-empty texts are prefixed with a space."""
        strings = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(strings, ""),
            strings,
            pc.binary_join_element_wise("", strings, " "),
        )
        data, offsets = from_binary(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = to_binary(data, bounds).dictionary_encode()
        ids = self._best_paths(*from_binary(segments.dictionary)).take(segments.indices)
        return to_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
            texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list and strip one leading space. Unknown ids become ⁇, and invalid UTF-8 becomes �."""
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        known_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
        )
        data, bounds = from_binary(
            self.surfaces.take(known_ids).fill_null(UNKNOWN_TEXT.encode())
        )
        raw = to_binary(
            data,
            bounds[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(False))

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run Viterbi search over the lattices of all segments, which must be non-empty."""
        lattice = self._lattice(data, offsets)
        # The best cumulative score at each byte, with an initial zero before every segment.
        best_scores = np.zeros(len(data) + len(offsets))
        score_indices = (
            np.arange(len(data)) + lengths_to_segment_ids(np.diff(offsets)) + 1
        )
        best_lengths = np.zeros(len(data), np.int64)
        for step, positions in enumerate(timestep_indices(offsets)):
            lengths = np.arange(min(step + 1, len(lattice)), 0, -1)[:, None]
            idx = score_indices.take(positions)
            path_scores = best_scores.take(idx - lengths) + self.scores.take(
                lattice.take((lengths - 1) * len(data) + positions)
            )
            best_scores[idx], best_lengths[positions] = path_scores.max(axis=0), len(
                lengths
            ) - path_scores.argmax(axis=0)

        on_path = np.zeros(len(data), bool)
        ends = offsets[1:] - 1
        starts = offsets[:-1]
        while len(ends):
            on_path[ends] = True
            ends = ends - best_lengths[ends]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        ends = np.flatnonzero(on_path)
        return to_lists(
            lattice[best_lengths[ends] - 1, ends], np.searchsorted(ends, offsets)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a matrix of piece ids indexed by ``[length - 1, end position]``, with -1 where no piece matches."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        matches = list(self.trie.walk(data, has_next))
        lattice = np.full((max(len(matches), 1), len(data)), -1, np.int32)
        lattice[0] = self.byte_ids.take(data)
        for length, ends, ids in matches:
            lattice[length - 1, ends] = ids
        return lattice


def encode_documents(
    documents: DataFrame, model: UnigramModel, verify: bool = True
) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids``. ``verify`` adds ``round_trip``: whether the ids decode to the text.

    Every text round-trips, since even a literal space marker uses byte fallback. An empty text has no tokens, and a
    null text has null ``ids``. Ties between segmentations are broken in favour of the longer last piece. Rows are
    encoded regardless of their ``doc_id``, and other columns are not read.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        columns = {
            "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
            "ids": ids,
        }
        if verify:
            columns["round_trip"] = pc.equal(
                model.decode(ids).fill_null(""), texts.fill_null("")
            )
        return to_structs(**columns)

    schema = f"struct<n_tokens long, ids array<int>{', round_trip boolean' if verify else ''}>"
    return documents.select(
        "doc_id", map_column(encode_batch, schema, "text").alias("found")
    ).select("doc_id", "found.*")


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``. Null ``ids`` give a null text, and control pieces are dropped."""
    return encoded.select(
        "doc_id", map_column(model.decode, "string", "ids").alias("text")
    )

"""Extract the main text of web pages by sequence labelling of their blocks (after Leonhardt, Anand and Khosla, 2020).

Each block is encoded as a vector of its tag path, hashed words and a few numeric features. A bidirectional LSTM
runs over all blocks of a page, so labels depend on context: a short line inside an article can be classified as
content, and a long one after it as a comment.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import bilstm
from tastemill.llm.adam import Weights, minimize
from tastemill.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tastemill.llm.html_blocks import Block, build_path_vocabulary, extract_text_blocks
from tastemill.llm.texts import split_normalized_words, map_column

PATH_VOCAB_SIZE = 384
WORD_BUCKETS = 256
HIDDEN_SIZE = 24
# Moves up or down the tree of this many levels or more are clipped to the last bucket.
_TREE_MOVE_BUCKETS = 4
_NUMERIC_FEATURE_COUNT = 7 + 2 * _TREE_MOVE_BUCKETS
_INPUT_SIZE = PATH_VOCAB_SIZE + WORD_BUCKETS + _NUMERIC_FEATURE_COUNT
_BATCH_BLOCKS = 4096
_LENGTH_BUCKETS = 6


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block labeller: the tag path vocabulary and the network weights."""

    vocabulary: Mapping[str, int]
    weights: Weights

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Return the text of the blocks labelled as content on each page, joined by newlines."""
        pages = [
            extract_text_blocks(html or "", self.vocabulary)
            for html in htmls.to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, pages)))
        if not offsets[-1]:
            return pa.repeat("", len(pages))
        batches = batched(
            chain.from_iterable(map(_with_text_fractions, pages)), _BATCH_BLOCKS
        )
        embeddings = np.vstack(
            [_vectors(batch) @ self.weights["embed"] for batch in batches]
        )
        labels = np.split(
            bilstm.predict(self.weights, embeddings, offsets) > 0.5, offsets[1:-1]
        )
        return pa.array(
            [
                "\n".join(block.text for block in compress(*page))
                for page in zip(pages, labels)
            ]
        )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text`` and its length in code points, ``n_chars``.

    Null HTML and pages without content produce empty text. Existing ``text`` or ``n_chars`` columns are overwritten.
    """
    extracted = pages.withColumn(
        "text", map_column(labeller.main_texts, "string", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop("html")


def fit_labeller(
    labelled: DataFrame,
    max_pages: int = 2000,
    steps: int = 500,
    batch_size: int = 16,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on ``html`` and main ``text`` columns. A block is content if it equals a line of that text.

    At most ``max_pages`` pages are sampled by hash. Pages with null HTML or no blocks are skipped, and at least one
    usable page is required.
    """
    valid_df = labelled.where(F.col("html").isNotNull()).select("html", "text")
    sample = (
        valid_df.orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
        .toArrow()
        .to_pydict()
    )
    vocabulary = build_path_vocabulary(sample["html"], PATH_VOCAB_SIZE)
    examples = []
    for html, text in zip(sample["html"], sample["text"]):
        if blocks := extract_text_blocks(html, vocabulary):
            lines = set((text or "").split("\n"))
            examples.append(
                _Example.of(blocks, [block.text in lines for block in blocks])
            )
    if not examples:
        raise ValueError("There is no labelled page with any text")
    # Bucket pages by length, since the longest page in a batch determines the step time.
    examples.sort(key=lambda example: len(example.labels))

    rng = np.random.default_rng(seed)
    weights = bilstm.init_weights(_INPUT_SIZE, HIDDEN_SIZE, rng)

    def compute_gradients() -> Weights:
        quantiles = (
            rng.integers(_LENGTH_BUCKETS) + rng.random(batch_size)
        ) / _LENGTH_BUCKETS
        pages = [examples[int(quantile * len(examples))] for quantile in quantiles]
        inputs = np.vstack([page.vectors() for page in pages])
        lengths = [len(page.labels) for page in pages]
        # Permute the word features of half the pages so that the labeller does not depend on the language.
        mask = np.repeat(np.arange(batch_size) % 2 == 0, lengths)
        word_features = inputs[:, PATH_VOCAB_SIZE:-_NUMERIC_FEATURE_COUNT]
        word_features[mask] = word_features[mask][:, rng.permutation(WORD_BUCKETS)]
        return bilstm.gradients(
            weights,
            inputs,
            lengths_to_offsets(lengths),
            np.concatenate([page.labels for page in pages]),
        )

    minimize(weights, compute_gradients, steps, rate=0.02)
    return BlockLabeller(vocabulary, weights)


class _Example(NamedTuple):
    """A labelled page, with its block feature vectors stored in sparse form."""

    cells: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, page: Sequence[Block], labels: Sequence[bool]) -> "_Example":
        vectors = _vectors(_with_text_fractions(page))
        nonzero_indices = np.flatnonzero(vectors != 0)
        return cls(nonzero_indices, vectors.take(nonzero_indices), np.array(labels))

    def vectors(self) -> np.ndarray:
        vectors = np.zeros((len(self.labels), _INPUT_SIZE), np.float32)
        vectors.put(self.cells, self.values)
        return vectors


def _with_text_fractions(page: Sequence[Block]) -> list[tuple[Block, float]]:
    """Pair each block with the fraction of the page's text contained in it and its siblings."""
    total_chars = sum(len(block.text) for block in page)
    return [(block, block.parent.chars / total_chars) for block in page]


def _vectors(blocks: Sequence[tuple[Block, float]]) -> np.ndarray:
    vectors = np.zeros((len(blocks), _INPUT_SIZE), np.float32)
    paths = np.frombuffer(
        b"".join(block.path.to_bytes(PATH_VOCAB_SIZE // 8) for block, _ in blocks),
        np.uint8,
    )
    vectors[:, :PATH_VOCAB_SIZE] = np.unpackbits(paths).reshape(-1, PATH_VOCAB_SIZE)

    words = split_normalized_words(pa.array([block.text for block, _ in blocks]))
    block_ids = lengths_to_segment_ids(words.counts)
    word_weights = 0.5 / np.sqrt(np.clip(words.counts, 4, WORD_BUCKETS))
    vectors[
        block_ids, PATH_VOCAB_SIZE + words.hashes().view(np.int64) % WORD_BUCKETS
    ] = word_weights[block_ids]

    stats = [
        (len(b.text), b.link_chars, b.text[-1] in ".!?", fraction, b.up, b.down)
        for b, fraction in blocks
    ]
    chars, link_chars, ends_sentence, fraction, up, down = np.array(stats).T
    tree_moves = (
        np.eye(_TREE_MOVE_BUCKETS).take(levels.astype(int), axis=0, mode="clip")
        for levels in (up, down)
    )
    features = [
        np.ones_like(chars),
        np.log(chars) / 4 - 1,
        chars > 80,
        np.minimum(link_chars / chars, 1),
        ends_sentence,
        fraction,
    ]
    vectors[:, -_NUMERIC_FEATURE_COUNT:] = np.column_stack(
        [*features, ["©" in block.text for block, _ in blocks], *tree_moves]
    )
    return vectors

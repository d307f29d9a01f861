"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tastemill import cli
from tastemill.llm import contamination, near_copies, pii, quality, unigram
from tastemill.llm.pii_examples import generate_labelled_examples
from tastemill.llm.tables import read_corpus_table, repartition_if_small
from tastemill.sources.storage import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_policy(repartition_if_small(docs), quality.STANDARD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_copies.drop_near_copies(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, even with up to 20% of its words edited."""
    leaks = contamination.find_leaks(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.drop_contaminated(docs, leaks)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. No rows are dropped."""
    return pii.redact(
        repartition_if_small(docs), pii.fit_tagger(generate_labelled_examples(spark))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id, n_tokens, ids, round_trip``."""
    return unigram.encode_documents(
        repartition_if_small(docs), unigram.UnigramModel.load()
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    sys.exit(cli.main(functions=[run]))

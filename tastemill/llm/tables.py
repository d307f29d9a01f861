"""Corpus tables, stored as Parquet at ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id, text, lang, source, n_chars``.
- ``pages``: ``page_id, url, html``.
- ``labels``: ``doc_id, quality, toxic``; binary (0 or 1) labels for a subset of the documents.
- ``benchmark``: ``item_id, text``; items that must not appear in training data.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.storage import get_size_bytes
from tastemill.sources.tables import get_table_path

SMALL_TABLE_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` reads only a few small files, to parallelize costly text processing."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) <= cores // 2
        and sum(get_size_bytes(spark, file) for file in files) < SMALL_TABLE_BYTES
    )
    return df.repartition(cores) if is_small else df

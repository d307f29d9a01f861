"""Parquet, CSV and JSON readers and writers with conventions shared by all jobs."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.runtime import gather
from tastemill.sources.csv_blocks import split_records
from tastemill.sources.storage import (
    exists,
    is_write_complete,
    materialize,
    materialize_with_metrics,
    create_local_df,
    get_size_bytes,
)

log = logging.getLogger(__name__)

# RFC 4180 with whitespace preserved: an unquoted empty field is null, and a quoted one is an empty string.
_CSV_COMMON_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark also reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {**_CSV_COMMON_OPTIONS, "nullValue": f"null-{uuid.uuid4().hex}"}


class EmptyTargetError(RuntimeError):
    """Raised when a load's target is missing, empty or incomplete."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    header: bool = True,
    delimiter: str = ",",
    multi_line: bool | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV files, validating the header against ``schema``.

    Without a schema, column types are inferred if ``infer_types`` is true; otherwise all columns are strings.

    Spark can split a large file across tasks only if no field contains a newline. If ``multi_line`` is None, a quick
    parallel scan detects multiline fields by looking for lines with an odd number of quotes. Large multiline files
    are split at record boundaries by ``split_records``, which produces the same rows.
    """
    if multi_line is None:
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        multi_line = not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()
    reader = spark.read.options(
        **CSV_READ_OPTIONS,
        header=header,
        sep=delimiter,
        multiLine=multi_line,
        enforceSchema=False,
    )
    df = reader.csv(path, schema=schema, inferSchema=infer_types and schema is None)
    records = (
        split_records(spark, path, df.columns if header else None, delimiter)
        if multi_line
        else None
    )
    if records is None:
        return df
    parsed = F.from_csv(
        "record", df.schema.toDDL(), {**CSV_READ_OPTIONS, "sep": delimiter}
    )
    return records.select(F.inline(F.array(parsed)))


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    multi_line: bool = True,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream CSV files with headers from ``folder``. Large files are splittable only if ``multi_line`` is false."""
    reader = spark.readStream.options(
        **CSV_READ_OPTIONS, header=True, multiLine=multi_line
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch).schema(schema).csv(folder)
    )


def read_rating_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read numeric ``user,item,rating`` lines, dropping malformed ones (including headers) and logging their count."""
    ratings = read_csv(
        spark,
        path,
        "user_id bigint, item_id bigint, rating double",
        header=False,
        multi_line=False,
    )
    ratings, metrics = materialize_with_metrics(
        ratings, sound=F.expr("count(user_id, item_id, rating)")
    )
    if invalid_count := metrics["rows"] - metrics["sound"]:
        log.warning(
            "Left out %d of %d lines of %s that are no rating triples",
            invalid_count,
            metrics["rows"],
            path,
        )
    return ratings.dropna()


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read whole files as ``file_path, file_text`` rows. A missing ``folder`` is treated as empty."""
    if not exists(spark, folder):
        log.warning("%s does not exist and is treated as empty", folder)
        return create_local_df(spark, [], "file_path string, file_text string")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("file_text"),
    )


def merge_sources(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Union all readable Parquet sources by column name and return the result along with the unreadable paths.

    Each source is first materialized to scratch storage, so a single corrupt file skips that entire source.
    """

    def try_snapshot(path: str) -> DataFrame | None:
        try:
            return materialize(spark.read.parquet(path))
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "Skipping unreadable source %s: %s", path, str(error).splitlines()[0]
            )
            return None

    snapshots = gather(spark, *(partial(try_snapshot, path) for path in paths))
    sources = [source for source in snapshots if source is not None]
    skipped_paths = [path for path, source in zip(paths, snapshots) if source is None]
    if not sources:
        raise FileNotFoundError(f"None of the sources can be read: {list(paths)}")
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        ),
        skipped_paths,
    )


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def overwrite_partitions(frame: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite)."""
    frame.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).mode("overwrite").parquet(path)


def safe_directory_name(value: Column) -> Column:
    """Return ``value`` if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(value.rlike(r"\A[a-z0-9][a-z0-9._-]{0,60}\z"), value).otherwise(
        F.sha2(value, 256)
    )


def write_csv(
    frame: DataFrame, path: str, *, header: bool = True, delimiter: str = ","
) -> DataFrame:
    """Overwrite the CSV files at ``path`` and read them back."""
    frame.write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS, header=header, sep=delimiter
    ).csv(path)
    return read_csv(
        frame.sparkSession,
        path,
        frame.schema,
        header=header,
        delimiter=delimiter,
        multi_line=True,
    )


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines files at ``path`` and read them back."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)
    return frame.sparkSession.read.schema(frame.schema).json(path)


def write_with_quarantine(frame: DataFrame, path: str) -> DataFrame:
    """Write rows with a null ``reason`` to ``output=accepted`` and the rest to ``output=quarantine``.

    A single write produces both partitions, so the input is read once and each row lands in exactly one.
    """
    output_partition = F.when(F.col("reason").isNull(), "accepted").otherwise(
        "quarantine"
    )
    return write_parquet(
        frame.withColumn("output", output_partition), path, ["output"]
    ).drop("output")


def validate_target(spark: SparkSession, path: str, min_rows: int = 0) -> None:
    """Raise unless ``path`` contains data files from a completed write, with at least ``min_rows`` Parquet rows.

    A zero-row table is valid by default, since that is the expected result when no source rows match.
    """
    if not is_write_complete(spark, path) or get_size_bytes(spark, path) == 0:
        raise EmptyTargetError(f"The target {path} is missing or empty")
    if min_rows and (row_count := spark.read.parquet(path).count()) < min_rows:
        raise EmptyTargetError(
            f"The target {path} has {row_count} rows, fewer than {min_rows}"
        )

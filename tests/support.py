"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.session import build_session
from tastemill.sources.tables import SCHEMAS, get_table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def get_spark_session() -> SparkSession:
    """Return the SparkSession shared by all tests."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``, with auto-broadcast disabled to simulate large tables."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def data_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect all rows into a pandas DataFrame."""
    return df.toArrow().to_pandas()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(get_table_path(folder, table_name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables in ``folder`` and return its rows."""
    return connect_duckdb(folder).execute(sql).fetchall()


def write_table(path: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of a raw table. Columns missing from a row are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [
            (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
            for value in row
            if isinstance(value, float)
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = connect_duckdb(folder).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    try:
        assert_same_rows(df, result.fetchall())
    except AssertionError as error:
        error.add_note(f"on the tables in {folder}")
        raise

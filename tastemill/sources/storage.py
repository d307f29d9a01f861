"""Utilities for shared storage paths and materialized intermediate tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RUN_DIR_NAME = f"tastemill-{uuid.uuid4().hex}"
_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_owned_dirs: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as Spark would resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map name to size in bytes for each file directly in ``folder`` that Spark would read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    files = (
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    )
    return {
        name: status.getLen()
        for name, status in files
        if status.isFile() and not name.startswith(("_", "."))
    }


def create_owned_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, register it as owned by this run and return ``path``. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    _owned_dirs.add(qualify_path(spark, path))
    return path


def remove_owned_path(spark: SparkSession, path: str) -> bool:
    """Delete a directory from ``create_owned_dir`` or a direct child of one; skip other paths and return False."""
    target = qualify_path(spark, path)
    if _owned_dirs.isdisjoint([target, target.rpartition("/")[0]]):
        return False
    _owned_dirs.discard(target)
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    return fs.delete(hadoop_path, True)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, so that writing an output cannot corrupt an input."""
    qualified_paths = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in paths
    )
    for outer, inner in zip(qualified_paths, qualified_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(f"Paths must not overlap: {outer} and {inner}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="tastemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this run's own folder under ``spark.checkpoint.dir``, which goes when the run ends."""
    fs, run_dir = _get_filesystem_and_path(
        spark, f"{_get_scratch_root(spark)}/{_RUN_DIR_NAME}"
    )
    if not fs.exists(run_dir):
        fs.mkdirs(run_dir)
        fs.deleteOnExit(run_dir)
    return f"{_current_scratch_scope.get() or run_dir.toString()}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory in this thread and delete it on exit, so streams do not accumulate tables."""
    scope_dir = scratch_path(spark, "scope")
    token = _current_scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        fs, hadoop_path = _get_filesystem_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result is computed once, has no lineage and a known size, and survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return the row count (``rows``) and ``metrics`` observed during the write."""
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"rows": F.count(F.lit(1)), **metrics}.items()
    ]
    return materialize(df.observe(observation, *aggregates)), observation.get


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Convert a few Python rows, such as a report, to a local relation that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)

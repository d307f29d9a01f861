"""List, copy and move files on shared storage in parallel across executors.

Spark's built-in file sources skip empty and hidden files and cannot control output file names, so tasks use
Arrow file systems directly. Paths within a tree are relative and use ``/`` as the separator.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.operators.relational import union_all
from tastemill.sources.storage import materialize_with_metrics, create_local_df

_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 10_000
_FILES_PER_TASK = 1000


@dataclass(frozen=True)
class Tree:
    """A directory tree on an Arrow file system."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, location: str) -> "Tree":
        """Create a tree from a URI or absolute path, mapping Hadoop's ``s3a://`` and ``s3n://`` to ``s3://``."""
        uri = re.sub(
            r"\As3[an]://",
            "s3://",
            f"file:{location}" if location.startswith("/") else location,
        )
        file_system, root = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
        return cls(file_system, root.rstrip("/"))

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the root, rejecting absolute paths and path traversal."""
        if relative_path.startswith("/") or ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} is not a path within {self.root}")
        return posixpath.join(self.root, relative_path)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return (
            self.file_system.get_file_info(self.path(relative_path)).type
            != fs.FileType.NotFound
        )

    def chunks(self, relative_path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks."""
        with self.file_system.open_input_stream(
            self.path(relative_path), compression=None
        ) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def measure(self, relative_path: str) -> tuple[int, str]:
        """Return a file's size in bytes and its SHA-256 checksum."""
        size, digest = 0, hashlib.sha256()
        for chunk in self.chunks(relative_path):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()

    def adopt(self, source_path: str, relative_path: str) -> None:
        """Move the file at ``source_path`` into the tree. The source must be on the same file system."""
        self.file_system.create_dir(posixpath.dirname(self.path(relative_path)))
        self.file_system.move(source_path, self.path(relative_path))

    def add(self, relative_path: str, chunks: Iterable[bytes]) -> None:
        """Write to a sibling staging directory, then move into place so the tree never contains a partial file."""
        staging_dir = f"{self.root}.incoming"
        self.file_system.create_dir(staging_dir)
        staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
        stream = self.file_system.open_output_stream(staging_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
            self.adopt(staging_path, relative_path)
        except OSError:
            self.file_system.delete_file(staging_path)
            raise


def flat_map_files(
    files: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``files``. ``func`` must be idempotent because tasks may be retried."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        )
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    file_count = files.count()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1, min(file_count, parallelism), file_count // _FILES_PER_TASK)
    return files.repartition(num_partitions).mapInArrow(process_batches, schema)


def list_files(spark: SparkSession, tree: Tree, prefix: str = "") -> DataFrame:
    """Return ``file_path, size_bytes, modified_at`` for all files whose path starts with the literal ``prefix``.

    Traverse breadth-first, listing each level's directories in parallel and pruning those that cannot match.
    """

    def list_children(file_path: str) -> Iterator[tuple]:
        for info in tree.file_system.get_file_info(
            fs.FileSelector(tree.path(file_path), allow_not_found=True)
        ):
            path = posixpath.join(file_path, info.base_name)
            if info.is_file and path.startswith(prefix):
                yield path, info.size, info.mtime_ns // 1000, True
            elif info.type == fs.FileType.Directory and (
                path.startswith(prefix) or prefix.startswith(f"{path}/")
            ):
                yield path, None, None, False

    schema = "file_path string, size_bytes bigint, modified_at timestamp_ntz, is_file boolean"
    pending_dirs = create_local_df(spark, [("",)], "file_path string")
    files_by_level = []
    while True:
        entries, metrics = materialize_with_metrics(
            flat_map_files(pending_dirs, list_children, schema),
            folders=F.count_if(~F.col("is_file")),
        )
        files_by_level.append(entries.where("is_file").drop("is_file"))
        if not metrics["folders"]:
            return union_all(files_by_level)
        pending_dirs = entries.where(~F.col("is_file")).select("file_path")

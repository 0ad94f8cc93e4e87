"""Distributed file operations: list, write, copy and delete files on the executors, with one row per file.

Paths are relative to a root directory and cannot escape it. Only paths are shuffled; content is streamed between files.
Writes are atomic, so failed tasks are safe to retry. Spark's built-in ``binaryFile`` source is unsuitable because it is
read-only and skips empty files and names that start with ``_``.
"""

import hashlib
import io
import os
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, exists, expr, lit, timestamp_micros, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.session import is_local
from earshot.sources import storage
from earshot.sources.scratch import materialize
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import write_noop

BATCH_ROWS = 4096
CHUNK_BYTES = 1024**2
TEMP_FILE_PREFIX = ".draft-"

Checksum = tuple[int, str]
CHECKSUM_SCHEMA = "size_bytes bigint, sha256 string"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)


class Folder:
    """File access under a fully qualified root directory, usable from executor tasks."""

    def __init__(self, root: str) -> None:
        if root.startswith("file:"):
            self._filesystem = fs.LocalFileSystem()
            self._base = root.removeprefix("file:")
        else:
            self._filesystem, self._base = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", root)
            )

    def read(
        self, path: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        with self._filesystem.open_input_file(self._locate(path)) as file:
            end = file.size() if length is None else start + length
            for offset in range(start, end, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, end - offset), offset)

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(
            self._filesystem.open_input_file(self._locate(path)), 64 * 1024
        )

    def lines(self, path: str, start: int, end: int) -> Iterator[bytes]:
        """Yield the complete lines that start in the byte range ``[start, end)``."""
        with self.open(path) as file:
            position = start
            if start:
                file.seek(start - 1)
                position += len(file.readline()) - 1
            while position < end and (line := file.readline()):
                position += len(line)
                yield line

    def write(self, path: str, chunks: Iterable[bytes]) -> Checksum:
        """Atomically write or overwrite a file."""
        with self._draft_of(path) as temp_path, self._filesystem.open_output_stream(
            temp_path, compression=None
        ) as file:
            return checksum(chunks, file.write)

    def copy(self, source: "Folder", source_path: str, target_path: str) -> None:
        """Atomically copy a file into this directory. Copies within one filesystem are not streamed through the task."""
        if not self._filesystem.equals(source._filesystem):
            self.write(target_path, source.read(source_path))
            return
        with self._draft_of(target_path) as temp_path:
            self._filesystem.copy_file(source._locate(source_path), temp_path)

    def entries(self, path: str) -> Iterator[dict]:
        """Yield the files and subdirectories directly under ``path``. Only files have a size."""
        for info in self._children(self._locate(path) if path else self._base):
            if info.type != fs.FileType.NotFound and not info.base_name.startswith(
                TEMP_FILE_PREFIX
            ):
                yield {
                    "path": info.path[len(self._base) + 1 :],
                    "size_bytes": info.size,
                    "modified_ns": info.mtime_ns,
                }

    def modified_ns(self, path: str) -> int:
        return self._filesystem.get_file_info(self._locate(path)).mtime_ns

    def remove(self, path: str) -> None:
        target = self._locate(path)
        if self._filesystem.get_file_info(target).is_file:
            self._filesystem.delete_file(target)

    def _children(self, directory: str) -> Iterator[fs.FileInfo]:
        # Arrow returns the whole directory listing as one list, so scan local filesystems lazily instead.
        if not isinstance(self._filesystem, fs.LocalFileSystem):
            yield from self._filesystem.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            )
        elif os.path.isdir(directory):
            with os.scandir(directory) as entries:
                yield from (
                    self._filesystem.get_file_info(entry.path) for entry in entries
                )

    @contextmanager
    def _draft_of(self, path: str) -> Iterator[str]:
        target = self._locate(path)
        temp_path = posixpath.join(
            posixpath.dirname(path), TEMP_FILE_PREFIX + uuid4().hex
        )
        self._filesystem.create_dir(posixpath.dirname(target))
        try:
            yield self._locate(temp_path)
            self._filesystem.move(self._locate(temp_path), target)
        except BaseException:
            self.remove(temp_path)
            raise

    def _locate(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a plain path inside {self._base}")
        return f"{self._base}/{path}"


def checksum(
    chunks: Iterable[bytes], on_chunk: Callable[[bytes], object] | None = None
) -> Checksum:
    """Compute the size and SHA-256 digest of a byte stream."""
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if on_chunk:
            on_chunk(chunk)
    return size, digest.hexdigest()


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def repartition_files(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition files across all cores. Spark sizes tasks by bytes, but a path is tiny compared to the I/O it represents.

    Rows are hash-partitioned by ``keys`` (default ``path``), so a retried stage assigns each file to the same task.
    """
    spark = files.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # A cluster may scale up, and shorter tasks lose less work on failure.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return files.repartition(num_partitions, *(keys or ["path"]))


def list_files(
    spark: SparkSession,
    root: str,
    prefix: str | Sequence[str] = "",
    recursive: bool = True,
    with_folders: bool = False,
) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``last_modified`` of files whose path starts with any given prefix.

    Directories are distributed to executors level by level, so no task lists a whole subtree. No content is read.
    The listing is eagerly materialized, so it is unaffected by later file changes and Spark knows its size.
    ``with_folders`` includes subdirectories in a non-recursive listing, with a trailing slash and a null size.
    """
    root, prefixes = storage.qualify_path(spark, root), (
        [prefix] if isinstance(prefix, str) else list(prefix)
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        yield from to_record_batches(
            (entry for path in paths for entry in folder.entries(path)), _LISTING_SCHEMA
        )

    is_file = col("size_bytes").isNotNull()
    path = when(is_file, col("path")).otherwise(concat("path", lit("/")))
    is_match_or_ancestor = exists(
        lit(prefixes), lambda p: path.startswith(p) | ~is_file & p.startswith(path)
    )
    start_dir = posixpath.dirname(posixpath.commonprefix(prefixes))
    directories_df = spark.range(0, 1, 1, 1).select(lit(start_dir).alias("path"))
    level_dfs = []
    while True:
        entries_df = directories_df.mapInArrow(
            list_directories, "path string, size_bytes bigint, modified_ns bigint"
        )
        level_dfs.append(materialize(entries_df.where(is_match_or_ancestor), "listing"))
        if not recursive or level_dfs[-1].where(~is_file).isEmpty():
            break
        directories_df = repartition_files(level_dfs[-1].where(~is_file).select("path"))
    entries_df = reduce(lambda acc, df: acc.union(df), level_dfs)
    listing_df = (
        entries_df if with_folders and not recursive else entries_df.where(is_file)
    )
    return listing_df.select(path.alias("path"), "size_bytes", _last_modified())


def _last_modified() -> Column:
    return timestamp_micros(expr("modified_ns div 1000")).alias("last_modified")


def for_each_file(
    df: DataFrame,
    roots: Sequence[str],
    action: Callable[..., tuple],
    drop: Sequence[str] = (),
    adds: str = CHECKSUM_SCHEMA,
) -> DataFrame:
    """Eagerly run ``action(row, *folders)`` on each row and append its results as the columns declared in ``adds``.

    The output is materialized, so reading it later does not repeat the file operations.
    """
    roots = [storage.qualify_path(df.sparkSession, root) for root in roots]
    result_schema = StructType.fromDDL(adds)
    passthrough_schema = df.drop(*drop, *result_schema.fieldNames()).schema
    passthrough_cols = passthrough_schema.fieldNames()
    result_fields = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folders = [Folder(root) for root in roots]
        for batch in filter(len, batches):
            results = zip(*(action(row, *folders) for row in batch.to_pylist()))
            result_arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, result_fields)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *result_arrays],
                [*passthrough_cols, *result_fields.names],
            )

    return materialize(
        df.mapInArrow(
            process_partition, StructType([*passthrough_schema, *result_schema])
        ),
        "files",
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``path``, overwriting any file. Null content is skipped and has a null checksum."""

    def write_file(row: dict, folder: Folder) -> tuple:
        return (
            (None, None)
            if row["content"] is None
            else folder.write(row["path"], [row["content"]])
        )

    return for_each_file(files, [root], write_file, ["content"])


def copy_files(paths_df: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy each row's ``source_path`` to its ``target_path`` within storage and add the copy's ``last_modified``."""

    def copy_file(row: dict, source: Folder, target: Folder) -> tuple[int]:
        target.copy(source, row["source_path"], row["target_path"])
        return (target.modified_ns(row["target_path"]),)

    copied_df = for_each_file(
        repartition_files(paths_df, "target_path"),
        [source_root, target_root],
        copy_file,
        adds="modified_ns bigint",
    )
    return copied_df.select(*paths_df.drop("last_modified").columns, _last_modified())


def checksum_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Compute the size and checksum of the file at each row's ``path``."""
    return for_each_file(
        repartition_files(paths_df),
        [root],
        lambda row, folder: checksum(folder.read(row["path"])),
    )


def remove_files(paths_df: DataFrame, root: str, managed_dir: ManagedDirectory) -> None:
    """Delete the file at each row's ``path``. ``root`` must be within a managed directory created by this run."""
    if not managed_dir.holds_folder(root):
        raise PermissionError(f"{root} was not made by this run")
    root = storage.qualify_path(paths_df.sparkSession, root)

    def remove_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                folder.remove(path)
            yield batch

    write_noop(repartition_files(paths_df).mapInArrow(remove_paths, paths_df.schema))

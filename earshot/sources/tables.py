"""File-based tables stored as directories.

Plain files have no transactions, so retrying an interrupted append would duplicate rows. Each append therefore writes
to its own ``load=<name>`` directory and becomes visible only once its commit marker exists. A load can include a
manifest of what it covers, which lets jobs track progress without a separate state store that could get out of sync.
A merged load lists its source loads and atomically replaces them on commit.
"""

import logging
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from earshot.schemas import ColumnTypes, to_ddl
from earshot.sources import storage
from earshot.sources.storage import ManagedDirectory

log = logging.getLogger(__name__)

LOAD_PARTITION_PREFIX = "load="
COMMIT_MARKER = "_COMMITTED"
MANIFEST_DIR = "_manifest"
MERGED, REPLACES = "merged-", "_replaces"

FILE_LISTING_SCHEMA = {
    "file": "string",
    "size_bytes": "bigint",
    "last_modified": "timestamp",
}
FILES_PER_READ = 20_000


def create_empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def write_noop(df: DataFrame) -> None:
    """Fully evaluate a DataFrame without writing output, for dry runs and benchmarks."""
    df.write.format("noop").mode("append").save()


def iter_file_batches(
    files: DataFrame, batch_size: int = FILES_PER_READ
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Split a materialized file listing into batches of about ``batch_size`` files, yielding each with its paths."""
    num_batches = math.ceil(files.count() / batch_size)
    for batch_index in range(num_batches):
        batch_df = files.filter(pmod(xxhash64("file"), lit(num_batches)) == batch_index)
        if paths := batch_df.select("file").toArrow()["file"].to_pylist():
            yield batch_df, paths


@dataclass(frozen=True)
class Table:
    """A table's location and layout. Without ``columns``, the schema is inferred from the files.

    If a ``predecessor`` table is set, reads include its rows, which are never copied or modified.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes | None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    predecessor: "Table | None" = None

    def read(self) -> DataFrame:
        """Read all committed loads and any externally written files. A missing table reads as empty."""
        if self.predecessor:
            return (
                replace(self, predecessor=None)
                .read()
                .unionByName(self.predecessor.read())
            )
        if not storage.exists(self.spark, self.path):
            return self.read_paths([])
        if not storage.glob(self.spark, f"{self.path}/{LOAD_PARTITION_PREFIX}*"):
            return self._scan([self.path], nested=False)
        return self.read_paths(self._visible_paths())

    def read_partition(
        self, *values: str, among: Callable[[str], bool] = lambda load: True
    ) -> DataFrame:
        """Read the rows with the given partition values from the loads whose names satisfy ``among``.

        Unlike a filter, this avoids listing the files of other partitions and loads.
        """
        partition_spec = list(zip(self.partition_by, values, strict=True))
        # Spark escapes some characters in directory names, so match them with wildcards here and exactly in the filter.
        partition_glob = "/".join(
            f"{name}={re.sub('[^A-Za-z0-9_]+', '*', value)}"
            for name, value in partition_spec
        )
        load_paths = [
            self.load_path(name) for name in self.load_folders() if among(name)
        ]

        def list_partition_dirs(load_dir: str) -> list[str]:
            is_committed = storage.exists(self.spark, f"{load_dir}/{COMMIT_MARKER}")
            return (
                storage.glob(self.spark, f"{load_dir}/{partition_glob}")
                if is_committed
                else []
            )

        with ThreadPoolExecutor() as pool:
            partition_dirs = [
                path
                for paths in pool.map(list_partition_dirs, load_paths)
                for path in paths
            ]
        df = self.read_paths(
            [
                *partition_dirs,
                *storage.glob(self.spark, f"{self.path}/{partition_glob}"),
            ]
        )
        if self.predecessor:
            df = df.unionByName(self.predecessor.read())
        return df.filter(
            reduce(and_, (col(name) == value for name, value in partition_spec))
        )

    def read_with_file(self) -> DataFrame:
        """Read the committed loads, adding a ``file`` metadata struct with ``file_path`` and ``file_size``."""
        paths = [self.load_path(name) for name in self.loads()]
        if not paths:
            return create_empty_df(
                self.spark,
                {
                    **self.columns,
                    "file": "struct<file_path: string, file_size: bigint>",
                },
            )
        reader = self.spark.read.format(self.format).options(
            **self.read_options, basePath=self.path
        )
        return (
            reader.schema(to_ddl(self.columns))
            .load(escape_glob_paths(paths))
            .withColumn("file", col("_metadata"))
        )

    def read_loads(self, names: Iterable[str]) -> DataFrame:
        return self.read_paths([self.load_path(name) for name in names])

    def read_unlisted(self) -> DataFrame:
        """Read the rows not covered by any manifest."""
        loads_without_manifest = sorted(
            set(self.loads()) - set(self._loads_with(MANIFEST_DIR))
        )
        return self.read_paths(
            [*map(self.load_path, loads_without_manifest), *self._foreign_paths()]
        )

    def files(self) -> DataFrame:
        """Recursively list the files of committed loads and external writers, without reading their contents."""
        return self.files_under(self._visible_paths())

    def foreign_files(self) -> DataFrame:
        """List the externally written files, or the table itself if it is a single file."""
        return self.files_under(
            [self.path]
            if storage.is_file(self.spark, self.path)
            else self._foreign_paths()
        )

    def files_under(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, FILE_LISTING_SCHEMA)
        reader = self.spark.read.format("binaryFile").options(
            **{**self.read_options, "recursiveFileLookup": "true"}
        )
        return (
            reader.load(escape_glob_paths(paths))
            .select("path", "length", "modificationTime")
            .toDF(*FILE_LISTING_SCHEMA)
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's files or directories."""
        # Scan each layout separately, or Spark would fail or silently skip files outside partition directories.
        paths_by_layout = groupby(
            sorted(paths, key=_get_partition_layout), _get_partition_layout
        )
        scans = [
            self._scan(escape_glob_paths(layout_paths), nested=True)
            for _, layout_paths in paths_by_layout
        ]
        if not scans:
            return create_empty_df(self.spark, self.columns or {})
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads that have not been replaced by a merge."""
        last_merge = self._last_merge()
        pattern = (
            _build_glob_alternation(
                set(self.load_folders()).difference(self._replaced_by(last_merge))
            )
            if last_merge
            else "*"
        )
        # Exclude concurrently committed merges, which would duplicate the loads they replace.
        return [
            name
            for name in self._loads_with(COMMIT_MARKER, pattern)
            if not name.startswith(MERGED) or name <= last_merge
        ]

    def load_folders(self) -> list[str]:
        """Return the names of all loads that have a directory, using a single listing."""
        return [
            path.rpartition(f"/{LOAD_PARTITION_PREFIX}")[2]
            for path in storage.glob(
                self.spark, f"{self.path}/{LOAD_PARTITION_PREFIX}*"
            )
        ]

    def replaced_loads(self) -> list[str]:
        """Return the names of all loads replaced by any past merge."""
        return self._replaced_by(self._last_merge())

    def load_path(self, name: str) -> str:
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(f"{name!r} cannot name a load")
        return f"{self.path}/{LOAD_PARTITION_PREFIX}{name}"

    def manifests(self, columns: ColumnTypes) -> DataFrame:
        """Read the manifests of all committed loads, adding the load name as ``load``."""
        paths = self._manifest_paths(self.loads())
        if not paths:
            return create_empty_df(self.spark, {**columns, "load": "string"})
        load_name = regexp_extract(
            "_metadata.file_path", f"/{LOAD_PARTITION_PREFIX}([^/]+)/{MANIFEST_DIR}/", 1
        )
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(*paths)
            .select(*columns, load_name.alias("load"))
        )

    def append(
        self,
        df: DataFrame,
        name: str | None = None,
        manifest: DataFrame | None = None,
        balanced: bool = False,
    ) -> ManagedDirectory | None:
        """Atomically append rows as one load, creating the table if needed.

        Returns the new directory, or None without writing anything if a load with that name is already committed.
        Set ``balanced`` to skip rebalancing when the rows are already grouped by partition.
        """
        name = name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        path = self.load_path(name)
        if (
            storage.exists(self.spark, f"{path}/{COMMIT_MARKER}")
            or name in self.replaced_loads()
        ):
            log.info("Skipped %s, which is committed already", path)
            return None
        self._write(df if balanced else self._balance(df), path, "static")
        if manifest is not None:
            manifest.write.parquet(f"{path}/{MANIFEST_DIR}/rows")
        storage.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        log.info("Committed %s", path)
        return ManagedDirectory(self.spark, storage.qualify_path(self.spark, path))

    def append_each(self, df: DataFrame, name: Column) -> None:
        """Append one load per distinct value of ``name`` in a single job, skipping loads that are already committed."""
        tagged_df = df.withColumn("load", name)
        load_names = {row.load for row in tagged_df.select("load").distinct().collect()}
        new_loads = sorted(load_names.difference(self.loads(), self.replaced_loads()))
        marker_paths = [f"{self.load_path(name)}/{COMMIT_MARKER}" for name in new_loads]
        columns = self.columns and {**self.columns, "load": "string"}
        table_by_load = replace(
            self, columns=columns, partition_by=("load", *self.partition_by)
        )
        table_by_load._write(
            table_by_load._balance(tagged_df.filter(col("load").isin(new_loads))),
            self.path,
            "dynamic",
        )
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda marker_path: storage.touch(self.spark, marker_path),
                    marker_paths,
                )
            )

    def merge_loads(
        self, names: Sequence[str], apply_layout: Callable[[DataFrame], DataFrame]
    ) -> str:
        """Compact loads and their manifests into one load and return its name. Source directories are not deleted."""
        if self.partition_by:
            raise ValueError(f"{self.path} has partitions")
        path = self.load_path(
            f"{MERGED}{int(self._last_merge().removeprefix(MERGED) or 0) + 1:09d}"
        )
        merged_schema_table = replace(
            self, read_options={**self.read_options, "mergeSchema": "true"}
        )
        self._write(apply_layout(merged_schema_table.read_loads(names)), path, "static")
        if manifest_paths := self._manifest_paths(names):
            manifest_df = self.spark.read.parquet(*manifest_paths, mergeSchema=True)
            manifest_df.hint("rebalance").write.parquet(f"{path}/{MANIFEST_DIR}/rows")
        storage.write_text(
            self.spark,
            f"{path}/{REPLACES}",
            "\n".join([*self.replaced_loads(), *names]),
        )
        storage.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        log.info("Committed %s in the place of %d loads", path, len(names))
        return path.rpartition(LOAD_PARTITION_PREFIX)[2]

    def beside(self, suffix: str, columns: ColumnTypes) -> "Table":
        """Return a sidecar Parquet table for job metadata about this table."""
        return Table(self.spark, f"{self.path.rstrip('/')}.{suffix}", columns)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        if storage.glob(self.spark, f"{self.path}/{LOAD_PARTITION_PREFIX}*"):
            raise ValueError(f"{self.path} is an append-only table")
        self._write(self._balance(df), self.path, "dynamic")
        log.info("Replaced partitions of %s", self.path)

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files, splitting skewed partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _loads_with(self, entry: str, pattern: str = "*") -> list[str]:
        paths = storage.glob(
            self.spark, f"{self.path}/{LOAD_PARTITION_PREFIX}{pattern}/{entry}"
        )
        return sorted(
            path.split("/")[-2].removeprefix(LOAD_PARTITION_PREFIX) for path in paths
        )

    def _last_merge(self) -> str:
        return max(self._loads_with(COMMIT_MARKER, f"{MERGED}*"), default="")

    def _replaced_by(self, merged_load: str) -> list[str]:
        return (
            storage.read_text(
                self.spark, f"{self.load_path(merged_load)}/{REPLACES}"
            ).split()
            if merged_load
            else []
        )

    def _manifest_paths(self, names: Iterable[str]) -> list[str]:
        return [
            f"{self.load_path(name)}/{MANIFEST_DIR}/rows"
            for name in self._loads_with(MANIFEST_DIR, _build_glob_alternation(names))
        ]

    def _foreign_paths(self) -> list[str]:
        children = storage.glob(self.spark, f"{self.path}/[^_.]*")
        return [
            path
            for path in children
            if not path.rpartition("/")[2].startswith(LOAD_PARTITION_PREFIX)
        ]

    def _visible_paths(self) -> list[str]:
        return [*map(self.load_path, self.loads()), *self._foreign_paths()]

    def _scan(self, paths: list[str], nested: bool) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.read_options)
        if nested:
            reader = reader.option("basePath", self.path)
        if self.columns:
            df = (
                reader.schema(to_ddl(self.columns))
                .load(paths)
                .selectExpr(*(f"`{name}`" for name in self.columns))
            )
            # Partition values are never null, but Spark writes empty strings as null partitions.
            return df.fillna("", list(self.partition_by)) if self.partition_by else df
        # Force partition columns to strings, or a keyword hash such as 00123456 would be inferred as a number.
        inferred_schema = reader.load(paths).drop("load").schema
        fields = [
            StructField(f.name, StringType()) if f.name in self.partition_by else f
            for f in inferred_schema
        ]
        return reader.schema(StructType(fields)).load(paths).drop("load")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        if self.columns:
            df = df.selectExpr(
                *(
                    f"CAST(`{name}` AS {dtype}) AS `{name}`"
                    for name, dtype in self.columns.items()
                )
            )
        writer = df.write.format(self.format).options(
            partitionOverwriteMode=overwrite_mode, **self.write_options
        )
        writer.mode("overwrite").partitionBy(*self.partition_by).save(path)


def _build_glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"


def _get_partition_layout(path: str) -> str:
    """Return the path up to its last partition directory, with partition values removed."""
    return re.sub("=[^/]*", "=", path).rpartition("=")[0]


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]

"""Hadoop FileSystem helpers for any storage that Spark can access."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every executor."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def is_empty_directory(spark: SparkSession, folder: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, folder)
    return not filesystem.listStatusIterator(hadoop_path).hasNext()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, as one Py4J call per path would take longer than the glob itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def create_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = _resolve(spark, source)
    if not filesystem.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@dataclass(frozen=True)
class ManagedDirectory:
    """A directory created by the library in the current run. Files are only ever deleted from managed directories."""

    spark: SparkSession
    path: str

    def holds(self, path: str) -> bool:
        """Return whether a fully qualified path is inside this directory."""
        return path.startswith(f"{self.path}/") and ".." not in path.split("/")

    def holds_folder(self, folder: str) -> bool:
        """Return whether ``folder`` is this directory or one of its descendants."""
        return self.holds(f"{qualify_path(self.spark, folder)}/")

    def remove_files(self, paths: Sequence[str]) -> list[str]:
        """Delete the given files and any subdirectories left empty. Paths outside this directory are skipped and returned."""

        def remove_if_managed(path: str) -> bool:
            filesystem, hadoop_path = _resolve(self.spark, path)
            if not self.holds(hadoop_path.toString()):
                return False
            filesystem.delete(hadoop_path, False)
            return True

        with ThreadPoolExecutor() as pool:
            was_removed = dict(zip(paths, pool.map(remove_if_managed, paths)))
            parent_dirs = {
                path.rsplit("/", 1)[0] for path in paths if was_removed[path]
            }
            list(
                pool.map(
                    lambda parent: is_empty_directory(self.spark, parent)
                    and remove_if_managed(parent),
                    parent_dirs,
                )
            )
        return [path for path in paths if not was_removed[path]]

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve(self.spark, self.path)
        filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        filesystem, hadoop_path = _resolve(self.spark, self.path)
        filesystem.deleteOnExit(hadoop_path)

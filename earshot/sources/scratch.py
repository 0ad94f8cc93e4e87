"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earshot.session import is_local
from earshot.sources import storage
from earshot.sources.storage import ManagedDirectory

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Only local sessions may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create an empty directory under the scratch root. It is deleted when its :func:`scope` or the application exits."""
    scratch_dir = ManagedDirectory(
        spark,
        storage.qualify_path(
            spark, f"{get_scratch_root(spark)}/earshot-{label}-{uuid4().hex}"
        ),
    )
    storage.create_directory(spark, scratch_dir.path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block so they do not accumulate in long-running applications."""
    scoped_dirs: list[ManagedDirectory] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Eagerly write a DataFrame to shared storage and read it back.

    This truncates lineage and survives executor loss. Unlike ``checkpoint()``, the result still supports column pruning
    and gives Spark accurate size statistics.
    """
    return _materialize_to_parquet(new_folder(rows.sparkSession, label), rows)


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration depends only on the previous one, storing at most two results at a time."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: ManagedDirectory | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` an iteration's result, then delete the previous checkpoint, invalidating its DataFrame."""
        scratch_dir = new_folder(rows.sparkSession, self._label)
        materialized_df = _materialize_to_parquet(scratch_dir, rows)
        if self._latest:
            self._latest.remove()
        self._latest = scratch_dir
        return materialized_df


def _materialize_to_parquet(
    scratch_dir: ManagedDirectory, rows: DataFrame
) -> DataFrame:
    path = f"{scratch_dir.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

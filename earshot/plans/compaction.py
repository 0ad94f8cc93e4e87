"""Small-file compaction for append-only tables."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, regexp_extract

from earshot.sources import storage
from earshot.sources.tables import LOAD_PARTITION_PREFIX, Table

TARGET_FILE_BYTES = 128 * 1024**2


def compact(landing: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Merge the loads that contain small files until at most one file is under half the target size.

    Readers see the same rows throughout, loads that arrive concurrently are left for the next compaction, and load
    history is preserved. Run only one compaction per table at a time. Returns the folders of replaced loads, which
    their owner may delete once they have no active readers.
    """
    small_file_count, total_bytes, loads_to_compact = _find_loads_with_small_files(
        landing, landing.loads(), target_bytes
    )
    num_files = math.inf
    # Tiny files shrink a lot when merged, so the first estimate of the file count may be too high.
    while small_file_count > 1 and num_files > 1:
        num_files = max(1, min(total_bytes // target_bytes, num_files - 1))
        merged_load = landing.merge_loads(
            loads_to_compact, partial(_repartition_evenly, files=num_files)
        )
        small_file_count, total_bytes, loads_to_compact = _find_loads_with_small_files(
            landing, [merged_load], target_bytes
        )
    obsolete_loads = set(landing.replaced_loads()).intersection(landing.load_folders())
    root = storage.qualify_path(landing.spark, landing.path)
    return [f"{root}/{LOAD_PARTITION_PREFIX}{name}" for name in sorted(obsolete_loads)]


def count_small_files(
    landing: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Count the ``small_files`` (under half the target size) that contain rows for each ``query_hash``."""
    files = (
        landing.read_with_file()
        .select("query_hash", "file.file_path", "file.file_size")
        .distinct()
    )
    return files.groupBy("query_hash").agg(
        count_if(2 * col("file_size") < target_bytes).alias("small_files")
    )


def _find_loads_with_small_files(
    landing: Table, load_names: list[str], target_bytes: int
) -> tuple[int, int, list[str]]:
    """Find which of the given loads contain small files, and return their small-file count, total bytes and names."""
    load_name = regexp_extract("file", f".*/{LOAD_PARTITION_PREFIX}([^/]+)/", 1).alias(
        "load"
    )
    small_file_count = count_if(2 * col("size_bytes") < target_bytes).alias("small")
    files = landing.files_under([landing.load_path(name) for name in load_names])
    load_stats = (
        files.groupBy(load_name)
        .agg(small_file_count, F.sum("size_bytes").alias("size"))
        .filter("small > 0")
        .collect()
    )
    return (
        sum(row.small for row in load_stats),
        sum(row.size for row in load_stats),
        sorted(row.load for row in load_stats),
    )


def _repartition_evenly(rows: DataFrame, files: int) -> DataFrame:
    """Repartition evenly, then sort each partition by keyword to improve compression and data skipping."""
    repartitioned = rows.repartition(files)
    sort_columns = [
        name for name in ("query_hash", "fetched_at") if name in rows.columns
    ]
    return (
        repartitioned.sortWithinPartitions(*sort_columns)
        if sort_columns
        else repartitioned
    )

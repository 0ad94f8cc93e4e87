"""Ingestion from the buffer into the landing zone, the append-only store of all captured records."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, xxhash64, zeroifnull

from earshot.operators.joins import broadcast_if_small
from earshot.operators.ranking import keep_max_per_key, with_row_number
from earshot.sources import scratch
from earshot.sources.jsonl import read_lines
from earshot.sources.scratch import materialize
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import (
    FILE_LISTING_SCHEMA,
    FILES_PER_READ,
    Table,
    iter_file_batches,
)

log = logging.getLogger(__name__)

# Manifest entry for each file in a load, including its record count and checksum at read time.
LANDED_FILES_SCHEMA = {
    **FILE_LISTING_SCHEMA,
    "version": "bigint",
    "records": "bigint",
    "checksum": "decimal(38, 0)",
    "rejected": "bigint",
}
REJECTS_SCHEMA = {"file": "string", "line": "string"}


def land(
    buffer: Table, landing: Table, files_per_load: int = FILES_PER_READ
) -> DataFrame:
    """Append new buffer records to the landing table unchanged, and return the files that are safe to delete.

    Each load commits atomically with its manifest, so an interruption cannot lose or duplicate records. A file is
    reread only if its size or modification time has changed. If it still starts with the previously ingested records,
    only the later ones are appended; otherwise its name was reused, and it is ingested in full. Lines that are not a
    single complete JSON object are quarantined (see :func:`read_rejected_lines`). Files that arrive during the run are
    left for the next one, and an empty or missing buffer is a no-op. The result follows ``FILE_LISTING_SCHEMA``.
    """
    buffer_files = materialize(buffer.files(), "files")
    manifest_entries = landing.manifests(LANDED_FILES_SCHEMA).dropna(subset="file")
    latest_entries = keep_max_per_key(
        manifest_entries,
        ["file"],
        ["version", "last_modified", "size_bytes", "records", "checksum"],
    )
    is_unchanged = expr(
        "known.size_bytes = size_bytes AND known.last_modified = last_modified"
    )
    file_states = buffer_files.join(
        latest_entries.select("file", struct("*").alias("known")), "file", "left"
    )
    with scratch.scope():
        pending_files = materialize(
            file_states.filter(col("known").isNull() | ~is_unchanged), "due"
        )
        for files, paths in iter_file_batches(pending_files, files_per_load):
            _land_files(read_lines(buffer, paths), files, landing)
    return buffer_files


def drain(
    buffer: Table, landing: Table, managed_dirs: Iterable[ManagedDirectory] = ()
) -> DataFrame:
    """Ingest the buffer with :func:`land`, then delete the ingested files from this run's ``managed_dirs``.

    Files from other writers are left for their owners to delete, and are returned.
    """
    landed_files = land(buffer, landing)
    for directory in managed_dirs:
        is_managed = col("file").startswith(f"{directory.path}/")
        for _, paths in iter_file_batches(landed_files.filter(is_managed)):
            directory.remove_files(paths)
        landed_files = landed_files.filter(~is_managed)
    return landed_files


def read_rejected_lines(landing: Table) -> DataFrame:
    """Return each distinct rejected ``line`` with its source ``file``."""
    return landing.beside("rejects", REJECTS_SCHEMA).read().distinct()


@scratch.scope()
def _land_files(lines: DataFrame, files: DataFrame, landing: Table) -> None:
    # Materialize the lines first, so the rows and manifest stay consistent even if a file grows during the load.
    is_record = col("record").isNotNull()
    derived_columns = {
        "hash": when(is_record, xxhash64("line")),
        "line": when(~is_record, col("line")),
    }
    lines = materialize(lines.withColumns(derived_columns), "lines")

    rejects = lines.dropna(subset="line")
    if reject_count := rejects.count():
        log.warning(
            "%d lines for %s are not whole JSON objects and were set aside",
            reject_count,
            landing.path,
        )
        landing.beside("rejects", REJECTS_SCHEMA).append(rejects)
    file_stats = lines.groupBy("file").agg(
        count("hash").alias("records"),
        _checksum().alias("checksum"),
        count("line").alias("rejected"),
    )
    manifest = files.join(file_stats, "file", "left").withColumn(
        "version", zeroifnull("known.version") + 1
    )
    new_records = _exclude_landed_records(
        lines.dropna(subset="hash"),
        files.filter("known.records > 0").select("file", "known"),
    )
    landing.append(
        new_records.select("record.*"), manifest=manifest.select(*LANDED_FILES_SCHEMA)
    )


def _exclude_landed_records(records: DataFrame, modified_files: DataFrame) -> DataFrame:
    """Drop the leading records of each modified file if their checksum matches the previously ingested records."""
    if modified_files.isEmpty():
        return records
    modified_files = broadcast_if_small(modified_files)
    numbered = with_row_number(
        records.join(modified_files, "file"), ["file"], ["position"]
    )
    prefixes = numbered.filter("place <= known.records").groupBy(
        "file", "known.records", "known.checksum"
    )
    unchanged_prefixes = (
        prefixes.agg(_checksum().alias("found"))
        .filter("found = checksum")
        .select("file", "records")
    )
    new_records = numbered.join(
        broadcast_if_small(unchanged_prefixes), "file", "left"
    ).filter("place > coalesce(records, 0)")
    return records.join(modified_files, "file", "left_anti").unionByName(
        new_records.select(*records.columns)
    )


def _checksum() -> Column:
    return F.sum(col("hash").cast(LANDED_FILES_SCHEMA["checksum"]))

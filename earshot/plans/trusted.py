"""Full rebuilds and incremental updates of the trusted zone from the landing zone."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.operators.cleaning import CleaningRule, clean, upsert_captures
from earshot.operators.joins import collect_if_small
from earshot.sources import scratch, storage
from earshot.sources.tables import (
    COMMIT_MARKER,
    FILE_LISTING_SCHEMA,
    MERGED,
    Table,
    iter_file_batches,
)

APPLIED_MARKER = "_APPLIED"


def rebuild_trusted(
    landing: Table,
    trusted: Table,
    rule: CleaningRule,
    query_hashes: Sequence[str] | None = None,
) -> None:
    """Overwrite the trusted partitions of all keywords in landing, or only those in ``query_hashes``.

    Other partitions are untouched, including those of keywords with no valid rows. Landing is append-only, so such a
    keyword cannot have had trusted rows either.
    """
    apply_pending_merges(trusted)
    trusted.overwrite_partitions(
        clean(_read_keyword_partitions(landing, query_hashes), rule)
    )


@scratch.scope()
def update_trusted(landing: Table, trusted: Table, rule: CleaningRule) -> None:
    """Incrementally merge the loads and externally written files added since the last update.

    The first update is a full rebuild. Merging is idempotent, so an interrupted run only causes the same rows to be
    merged again.
    """
    checkpoint = trusted.beside(
        "seen", {"landing_load": "string", **FILE_LISTING_SCHEMA}
    )
    processed_loads = {
        row.landing_load
        for row in checkpoint.read().select("landing_load").dropna().collect()
    }
    checkpoint_dfs, batch_iterators = [], []
    for table in filter(None, [landing, landing.predecessor]):
        new_loads = [
            name
            for name in (*table.replaced_loads(), *table.loads())
            if table.load_path(name) not in processed_loads
        ]
        files = scratch.materialize(
            table.foreign_files().join(
                checkpoint.read(), list(FILE_LISTING_SCHEMA), "left_anti"
            ),
            "files",
        )
        load_paths = pa.array(map(table.load_path, new_loads), pa.string())
        checkpoint_dfs += [
            files,
            trusted.spark.createDataFrame(pa.table({"landing_load": load_paths})),
        ]
        batch_iterators.append(_read_new_rows(table, files, processed_loads))
    checkpoint_entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        checkpoint_dfs,
    )
    if not checkpoint.loads():
        rebuild_trusted(landing, trusted, rule)
    elif checkpoint_entries.isEmpty():
        return
    else:
        for batch in chain(*batch_iterators):
            merge_into_trusted(batch, trusted, rule)
    checkpoint.append(checkpoint_entries.hint("rebalance"))


def _read_new_rows(
    table: Table, files: DataFrame, processed_loads: set[str]
) -> Iterator[DataFrame]:
    # A compacted load has new rows only if some load was compacted before it was processed.
    new_loads = [
        name for name in table.loads() if table.load_path(name) not in processed_loads
    ]
    if all(
        name.startswith(MERGED) or table.load_path(name) in processed_loads
        for name in table.replaced_loads()
    ):
        new_loads = [name for name in new_loads if not name.startswith(MERGED)]
    if new_loads:
        yield table.read_loads(new_loads)
    for _, paths in iter_file_batches(files):
        yield (
            table.read()
            if storage.is_file(table.spark, table.path)
            else table.read_paths(paths)
        )


def merge_into_trusted(
    new_rows: DataFrame, trusted: Table, rule: CleaningRule
) -> DataFrame:
    """Upsert newly landed rows into a trusted table, and return the changed keys with their ``outcome``.

    Only keyword partitions with new rows are read and rewritten. Partition overwrites are not atomic, so the merged
    partitions go to a write-ahead journal first. If the overwrite is interrupted, the next job completes it first.
    """
    apply_pending_merges(trusted)
    affected_hashes = collect_if_small(new_rows.select("query_hash").distinct())
    existing_rows = _read_keyword_partitions(
        trusted,
        None if affected_hashes is None else affected_hashes["query_hash"].to_pylist(),
    )
    journal = _journal_table(trusted)
    load_name = uuid4().hex
    entry = journal.append(upsert_captures(existing_rows, new_rows, rule), load_name)

    changed_rows = journal.read_loads([load_name]).filter(col("outcome") != "unchanged")
    changed_keys = scratch.materialize(
        changed_rows.select(*rule.keys, "outcome"), "changes"
    )
    if changed_keys.isEmpty():
        storage.touch(trusted.spark, f"{entry.path}/{APPLIED_MARKER}")
    apply_pending_merges(trusted)
    # Delete the commit marker first, so a partially deleted journal entry is never mistaken for a pending one.
    entry.remove_files([f"{entry.path}/{COMMIT_MARKER}"])
    entry.remove()
    return changed_keys


def apply_pending_merges(trusted: Table) -> None:
    """Replay unapplied journal entries by overwriting their partitions in the trusted table."""
    journal = _journal_table(trusted)
    for load_name in journal.loads():
        marker_path = f"{journal.load_path(load_name)}/{APPLIED_MARKER}"
        if not storage.exists(trusted.spark, marker_path):
            trusted.overwrite_partitions(journal.read_loads([load_name]))
            storage.touch(trusted.spark, marker_path)


def _journal_table(trusted: Table) -> Table:
    return trusted.beside("journal", {**trusted.columns, "outcome": "string"})


def _read_keyword_partitions(
    table: Table, query_hashes: Sequence[str] | None
) -> DataFrame:
    return (
        table.read()
        if query_hashes is None
        else table.read().filter(col("query_hash").isin(list(query_hashes)))
    )

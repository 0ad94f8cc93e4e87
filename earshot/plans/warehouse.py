"""Product snapshots and the sentiment warehouse.

Full snapshots are appended to both tables, one per product and run. Each load's manifest lists its snapshots, so a job
can find missing ones without scanning the history. A warehouse load's name starts with its first and last load date, so
dashboards can prune loads outside their date range.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    size,
    sort_array,
    timestamp_seconds,
)

from earshot.functions.times import DAY, to_utc, timestamp_literal
from earshot.operators import history
from earshot.operators.catalog import NETWORKS
from earshot.operators.dashboard import filter_date_range
from earshot.operators.joins import broadcast_if_small
from earshot.operators.ranking import keep_max_per_key
from earshot.operators.sentiment import (
    Lexicon,
    score_changed_posts,
    score_posts,
    with_digest,
)
from earshot.operators.skew import HotKeys, repartition_for_replication, is_single_wave
from earshot.operators.unify import (
    normalize_posts,
    build_product_posts,
    with_extraction_id,
    with_attachments,
)
from earshot.schemas import PRODUCT_KEY
from earshot.sources import scratch
from earshot.sources.tables import Table

SNAPSHOT = {
    "company_id": "string",
    "product_id": "string",
    "extraction_id": "timestamp",
}


def format_run_name(run_time: datetime) -> str:
    return f"{to_utc(run_time):%Y%m%dT%H%M%S.%f}"


def _build_load_name(first: datetime, last: datetime, suffix: str | None = None) -> str:
    return f"{to_utc(first).date()}_{to_utc(last).date()}_{format_run_name(last)}-{suffix or uuid4().hex[:12]}"


def list_stored_snapshots(table: Table) -> DataFrame:
    """Return the snapshots in a table, each with its ``load``, which is null for rows written without a manifest."""
    unlisted = table.read_unlisted().select(*SNAPSHOT).distinct()
    return table.manifests(SNAPSHOT).unionByName(unlisted, allowMissingColumns=True)


def _find_missing_snapshots(table: Table, snapshots: DataFrame) -> DataFrame:
    return scratch.materialize(
        snapshots.join(list_stored_snapshots(table), list(SNAPSHOT), "left_anti"), "due"
    )


@scratch.scope()
def append_snapshot(
    trusted: Mapping[str, DataFrame],
    plan: DataFrame,
    exploitation: Table,
    run_time: datetime,
    networks: Sequence[str] = NETWORKS,
) -> None:
    """Append this run's snapshot for every product in the tracking plan that does not have it yet.

    ``trusted`` maps table names to DataFrames for the given ``networks``. An unknown network raises ``ValueError``.
    """
    posts = normalize_posts(trusted, networks)
    pending = _find_missing_snapshots(
        exploitation, plan.withColumn("extraction_id", timestamp_literal(run_time))
    )
    if not pending.isEmpty():
        snapshot = with_extraction_id(
            build_product_posts(posts, pending), timestamp_literal(run_time)
        )
        exploitation.append(snapshot, manifest=pending.select(*SNAPSHOT).distinct())


@scratch.scope()
def load_warehouse(
    exploitation: Table,
    warehouse: Table,
    lexicon: Lexicon,
    load_time: datetime,
    rescore_all: bool = False,
) -> None:
    """Score the snapshots missing from the warehouse and append them with a single load time.

    With ``rescore_all`` (e.g. after a lexicon change), every snapshot is appended again, once per load time.
    The files store a digest of each post and the lexicon, so unchanged posts are not rescored.
    """
    pending = list_stored_snapshots(exploitation)
    if not rescore_all:
        pending = _find_missing_snapshots(warehouse, pending)
    loads = {row.load for row in pending.select("load").distinct().collect()}
    if not loads:
        return
    snapshots = pending.select(*SNAPSHOT).distinct()
    candidates = exploitation.read_loads(sorted(loads - {None})).unionByName(
        exploitation.read_unlisted()
    )
    posts = candidates.join(broadcast_if_small(snapshots), list(SNAPSHOT), "left_semi")
    posts = with_digest(posts, lexicon)
    target_table = replace(warehouse, columns={**warehouse.columns, "digest": "binary"})
    if previous_loads := _find_latest_loads(warehouse, snapshots):
        scored = score_changed_posts(
            posts,
            target_table.read_loads(previous_loads),
            lexicon,
            HotKeys(candidates, PRODUCT_KEY),
        )
    elif is_single_wave(candidates):
        scored = score_posts(HotKeys(candidates, PRODUCT_KEY).balance(posts), lexicon)
    else:
        # Snapshots are already partitioned by product, so large ones are scored and written without a shuffle.
        scored = score_posts(posts, lexicon)
    load_name = _build_load_name(
        load_time, load_time, "rescored" if rescore_all else None
    )
    target_table.append(
        scored.withColumn("transaction_timestamp", timestamp_literal(load_time)),
        load_name,
        snapshots,
        balanced=True,
    )


def _find_latest_loads(warehouse: Table, products: DataFrame) -> list[str]:
    """Return the loads containing the latest snapshots of ``products``: usually one, and at most one per product."""
    if not warehouse.load_folders():
        return []
    snapshots = warehouse.manifests(SNAPSHOT).join(
        products, list(PRODUCT_KEY), "left_semi"
    )
    latest = keep_max_per_key(snapshots, PRODUCT_KEY, ["extraction_id", "load"])
    return [row.load for row in latest.select("load").distinct().collect()]


@scratch.scope()
def backfill_warehouse(
    landing: Mapping[str, DataFrame],
    plan: DataFrame,
    warehouse: Table,
    lexicon: Lexicon,
    period: int = DAY,
    until: datetime | None = None,
) -> None:
    """Backfill missing point-in-time snapshots for past runs, with one run every ``period`` seconds.

    Set ``until`` while rows are still being collected, or the current period's incomplete snapshot becomes permanent.
    """
    runs = (
        plan.select(*PRODUCT_KEY)
        .distinct()
        .withColumn("run", explode(history.get_run_times(landing, period)))
    )
    expected = runs.withColumn("extraction_id", timestamp_seconds("run"))
    pending = _find_missing_snapshots(
        warehouse,
        (
            expected.filter(col("extraction_id") <= timestamp_literal(until))
            if until
            else expected
        ),
    )
    if pending.isEmpty():
        return
    pending_runs = broadcast_if_small(
        pending.groupBy(*PRODUCT_KEY).agg(sort_array(collect_list("run")).alias("runs"))
    )
    spans = history.build_post_history(landing, plan, period).join(
        pending_runs, list(PRODUCT_KEY)
    )
    pending_spans = spans.withColumn("runs", history.covered_runs(col("runs"))).filter(
        size("runs") > 0
    )

    # Repartition the spans for writing before exploding them by run, so the exploded rows are never shuffled.
    # Repartitioning measures the spans first, so materialize them to avoid cleaning and scoring them twice.
    scored = scratch.materialize(
        with_attachments(score_posts(pending_spans, lexicon)), "spans"
    )
    exploded = history.explode_spans_by_run(
        repartition_for_replication(scored, PRODUCT_KEY, size("runs")), col("runs")
    )
    snapshot_rows = exploded.withColumn("extraction_id", col("transaction_timestamp"))
    time_range = (
        datetime.fromtimestamp(run, UTC)
        for run in pending.agg(F.min("run"), F.max("run")).first()
    )
    warehouse.append(
        snapshot_rows,
        _build_load_name(*time_range),
        pending.select(*SNAPSHOT),
        balanced=True,
    )


def read_product(
    warehouse: Table,
    company_id: str,
    product_id: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read one product's rows, scanning only its partition. Returns no rows if the warehouse or product is missing.

    If both dates are given, only rows loaded in that range are returned, and other loads are pruned.
    """

    def overlaps_date_range(load_name: str) -> bool:
        date_match = re.match(r"(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)_", load_name)
        return not (date_match and start and end) or (
            date_match[1] <= f"{end:%F}" and date_match[2] >= f"{start:%F}"
        )

    return filter_date_range(
        warehouse.read_partition(company_id, product_id, among=overlaps_date_range),
        start,
        end,
    )

"""The scheduled batch pipeline, from archived responses to the warehouse, for all products in one Spark application."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from earshot.functions.times import truncate_to_hour
from earshot.operators.catalog import TIERS, Tier, build_tracking_plan
from earshot.operators.cleaning import RULES
from earshot.operators.sentiment import Lexicon
from earshot.operators.unify import POST_TABLES
from earshot.plans.ingest import ArchivedResponses, ingest, ingest_runs
from earshot.plans.lake import Lake
from earshot.plans.landing import drain
from earshot.plans.parallel import for_each_table
from earshot.plans.trusted import rebuild_trusted, update_trusted
from earshot.plans.warehouse import append_snapshot, load_warehouse, format_run_name
from earshot.sources import scratch


def run_batch(
    lake: Lake,
    catalog: DataFrame,
    lexicon: Lexicon,
    run_time: datetime,
    archived: ArchivedResponses | None = None,
    tiers: Mapping[str, Tier] = TIERS,
    rescore_all: bool = False,
    incremental: bool = False,
    by_tier: bool = False,
) -> None:
    """Ingest, land, clean, unify, score and publish. Without ``archived`` responses, start from the buffer.

    Every step is idempotent for a given ``run_time``, so restarting an interrupted run or repeating a completed one
    produces the same rows. With ``incremental``, only new loads are cleaned and merged, which is faster once landing
    holds many versions of each record. With ``by_tier``, only products whose tier is scheduled for this hour are
    ingested, each with its own lookback window.
    """
    refresh_trusted = update_trusted if incremental else rebuild_trusted
    if archived and by_tier:
        ingest_runs(
            lake, archived, catalog, tiers, truncate_to_hour(run_time), run_time
        )

    @scratch.scope()
    def refresh_table(table: str) -> None:
        buffer = lake.buffer(table)
        landing = lake.landing(table)
        created_dir = (
            ingest(archived, table, buffer, format_run_name(run_time))
            if archived and not by_tier
            else None
        )
        drain(buffer, landing, [created_dir] if created_dir else [])
        refresh_trusted(landing, lake.trusted(table), RULES[table])

    for_each_table(lake.spark, RULES, refresh_table)
    trusted = {name: lake.trusted(name).read() for name in POST_TABLES}
    append_snapshot(
        trusted, build_tracking_plan(catalog, tiers), lake.exploitation, run_time
    )
    load_warehouse(lake.exploitation, lake.warehouse, lexicon, run_time, rescore_all)

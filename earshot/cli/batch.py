"""Batch commands that load data into the lake."""

from earshot import schemas
from earshot.cli.commands import BY_TIER, Call, command
from earshot.functions.times import truncate_to_hour
from earshot.operators.cleaning import RULES
from earshot.operators.search import LookbackSearch
from earshot.operators.unify import POST_TABLES
from earshot.plans import warehouse
from earshot.plans.batch import run_batch
from earshot.plans.compaction import compact
from earshot.plans.ingest import ArchivedResponses, ingest, ingest_runs
from earshot.plans.lake import KEYWORD_PARTITION_COLUMNS, Lake
from earshot.plans.landing import land
from earshot.plans.media import copy_folder, run_media_pipeline
from earshot.plans.trusted import merge_into_trusted, rebuild_trusted
from earshot.sources.jsonl import jsonl_table
from earshot.sources.tables import write_noop


def _load_archived_responses(call: Call) -> ArchivedResponses:
    pages = call.data().read("api_pages")
    lookback = getattr(call.args, "lookback", None)
    has_fixed_lookback = lookback not in (None, BY_TIER)
    due_pages = (
        pages.filter(LookbackSearch(lookback, call.run_time).condition("fetched_at"))
        if has_fixed_lookback
        else None
    )
    index = (
        Lake(call.spark, call.args.lake).index
        if has_fixed_lookback and call.args.lake
        else None
    )
    return ArchivedResponses(
        pages, call.data().read("caption_tracks"), due=due_pages, index=index
    )


@command(
    "--lake --catalog",
    "--tiers --lexicon --data --lookback --run-time --rescore-all --incremental --format",
)
def _batch(call: Call) -> None:
    """Ingest any archived responses in --data, then land, clean, unify and score all products."""
    responses = _load_archived_responses(call) if call.args.data else None
    options = {
        "rescore_all": call.args.rescore_all,
        "incremental": call.args.incremental,
    }
    options["by_tier"] = call.args.lookback == BY_TIER
    run_batch(
        call.lake(),
        call.catalog(),
        call.lexicon(),
        call.run_time,
        responses,
        call.tiers(),
        **options
    )


@command("--data", "--lake --lookback --run-time", table=list(RULES))
def _ingest(call: Call) -> None:
    """Buffer one record type from archived responses. Without --lake, do a dry run that discards the records."""
    if call.args.lookback == BY_TIER:
        raise SystemExit("Windows by tier need a catalog; use ingest-runs")
    table = call.args.table
    if call.args.lake:
        buffer = Lake(call.spark, call.args.lake).buffer(table)
        ingest(
            _load_archived_responses(call),
            table,
            buffer,
            warehouse.format_run_name(call.run_time),
        )
    else:
        write_noop(_load_archived_responses(call).records(table))


@command("--data --lake --catalog", "--tiers --first-run --run-time --output --format")
def _ingest_runs(call: Call) -> None:
    """Land the runs scheduled in the hour of --run-time, or all since --first-run, using each tier's lookback window."""
    first_run = call.args.first_run or truncate_to_hour(call.run_time)
    call.deliver(
        ingest_runs(
            call.lake(),
            _load_archived_responses(call),
            call.catalog(),
            call.tiers(),
            first_run,
            call.run_time,
        )
    )


@command("--buffer --landing", "--schema-of --format")
def _land(call: Call) -> None:
    """Append a buffer's new files to a landing table, and print the files that are safe to delete."""
    columns = schemas.LANDING.get(call.args.schema_of)
    buffer = jsonl_table(
        call.spark, call.args.buffer, columns, KEYWORD_PARTITION_COLUMNS
    )
    for row in land(buffer, call.table(call.args.landing, columns)).toLocalIterator():
        print(row.file)


@command("--landing", "--schema-of --target-mib --format")
def _compact(call: Call) -> None:
    """Compact a landing table's small loads into large files, and print the directories that are safe to delete."""
    landing = call.table(call.args.landing, schemas.LANDING.get(call.args.schema_of))
    for folder in compact(landing, call.args.target_mib * 1024**2):
        print(folder)


@command("--landing --trusted", "--query-hashes --format", table=list(RULES))
def _clean(call: Call) -> None:
    """Rebuild a trusted table from its landing table."""
    rebuild_trusted(
        call.landing(), call.trusted(), RULES[call.args.table], call.args.query_hashes
    )


@command("--landing --trusted", "--format", table=list(RULES))
def _merge(call: Call) -> None:
    """Merge a table of newly landed rows into a trusted table."""
    merge_into_trusted(
        call.landing().read(), call.trusted(), RULES[call.args.table]
    ).groupBy("outcome").count().show()


@command("--lake --catalog", "--tiers --exploitation --run-time --networks --format")
def _unify(call: Call) -> None:
    """Append a snapshot of each product's trusted posts to the exploitation table."""
    lake = call.lake()
    output_table = call.table(
        call.args.exploitation or lake.exploitation.path,
        schemas.EXPLOITATION,
        schemas.PRODUCT_KEY,
    )
    trusted_dfs = {name: lake.trusted(name).read() for name in POST_TABLES}
    warehouse.append_snapshot(
        trusted_dfs, call.plan(), output_table, call.run_time, call.args.networks
    )


@command("--exploitation --warehouse", "--lexicon --run-time --rescore-all --format")
def _score(call: Call) -> None:
    """Add sentiment labels to new snapshots and append them to the warehouse."""
    snapshot_table = call.table(
        call.args.exploitation, schemas.EXPLOITATION, schemas.PRODUCT_KEY
    )
    warehouse_table = call.table(
        call.args.warehouse, schemas.WAREHOUSE, schemas.PRODUCT_KEY
    )
    warehouse.load_warehouse(
        snapshot_table,
        warehouse_table,
        call.lexicon(),
        call.run_time,
        call.args.rescore_all,
    )


@command("--lake --catalog", "--tiers --lexicon --run-time --format")
def _backfill(call: Call) -> None:
    """Backfill the warehouse's missing daily snapshots from the landing zone."""
    lake = call.lake()
    landing_dfs = {name: lake.landing(name).read() for name in POST_TABLES}
    warehouse.backfill_warehouse(
        landing_dfs, call.plan(), lake.warehouse, call.lexicon(), until=call.run_time
    )


@command("--data --lake --catalog", "--tiers")
def _media(call: Call) -> None:
    """Load the media downloads in --data through the lake's zones into each product's directories."""
    report = run_media_pipeline(
        call.data().read("media_blobs"), call.catalog(), call.args.lake, call.tiers()
    )
    report.groupBy("status").count().show()


@command("--source --target", "--prefix --output")
def _copy_files(call: Call) -> None:
    """Recursively copy files from --source to --target, flattening paths to their base names."""
    call.deliver(
        copy_folder(
            call.spark,
            call.args.source,
            call.args.target,
            call.args.prefix,
            keep_levels=0,
        )
    )

"""Tests for the batch jobs: stored output, crash recovery and idempotency."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, pmod, rand

from earshot import schemas
from earshot.operators.catalog import build_tracking_plan
from earshot.operators.cleaning import (
    BODY_COLUMNS,
    DETAIL_COLUMNS,
    RULES,
    cast_columns,
    clean,
)
from earshot.operators.sentiment import Lexicon
from earshot.operators.unify import POST_TABLES
from earshot.plans import batch, warehouse
from earshot.plans.compaction import compact
from earshot.plans.ingest import ArchivedResponses
from earshot.plans.lake import KEYWORD_PARTITION_COLUMNS, Lake
from earshot.plans.landing import LANDED_FILES_SCHEMA, drain, land, read_rejected_lines
from earshot.plans.trusted import (
    APPLIED_MARKER,
    apply_pending_merges,
    merge_into_trusted,
    rebuild_trusted,
    update_trusted,
)
from earshot.queries import zones_sql
from earshot.queries.inputs import RUN_TIME, WATCH_URL, QueryInputs
from earshot.sources import storage
from earshot.sources.jsonl import jsonl_table
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import Table
from tests.odd_tables import keyword_hash, product
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    create_df,
    to_local_path,
    collect_rows,
    run_sql,
    collect_values,
)

POST_RULES = RULES["bluesky_posts"]
ONE = keyword_hash("one")
TWO = keyword_hash("two")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


def captures(spark, *rows, table="bluesky_posts"):
    defaults = {
        "uri": "p",
        "text": "good",
        "created_at": "2025-03-01T00:00:00Z",
        "query_hash": ONE,
    }
    return create_df(
        spark,
        schemas.LANDING[table],
        [{**defaults, "fetched_at": at("2025-03-02"), **row} for row in rows],
    )


def plan_of(spark, *products):
    return build_tracking_plan(
        create_df(spark, schemas.CATALOG, [(0, "acme", list(products))])
    )


def list_table_files(table: Table, pattern: str) -> set[Path]:
    return set(Path(table.path).rglob(pattern))


def test_drain_deletes_only_owned_files_that_were_loaded(spark, lake, monkeypatch):
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    owned_load = buffer.append(captures(spark, {"uri": "own"}), "mine")
    external_file = Path(buffer.path, f"query_hash={TWO}", "collector.jsonl")
    late_file = Path(buffer.path, "load=mine", f"query_hash={ONE}", "late.jsonl")
    external_file.parent.mkdir()
    external_file.write_text('{"uri": "foreign"}\n')
    original_append = Table.append

    def append_with_late_file(*args, **kwargs):
        late_file.write_text('{"uri": "late"}\n')
        return original_append(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", append_with_late_file)
        assert collect_values(drain(buffer, landing, [owned_load]), "file") == [
            f"file:{external_file}"
        ]
    assert list_table_files(buffer, "[!.]*.json*") == {external_file, late_file}
    drain(buffer, landing)
    drain(buffer, landing)
    assert collect_rows(landing.read(), "uri", "query_hash") == [
        ("foreign", TWO),
        ("late", ONE),
        ("own", ONE),
    ]


def test_land_supports_any_directory_layout_and_reused_file_names(spark, lake):
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    names = [
        "flat.jsonl",
        "odd [1]{a,b}*%20.json",
        "query_hash=1/a.jsonl",
        "x/query_hash=1/a.json",
        "y/a.json",
    ]
    for name in names:
        Path(buffer.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(buffer.path, name).write_text(json.dumps({"uri": name}))
    assert (
        land(buffer, landing, files_per_load=2).count() == len(names)
        and len(landing.loads()) > 1
    )
    Path(buffer.path, names[0]).write_text(
        json.dumps({"uri": "same name, other record"})
    )
    land(buffer, landing)
    assert collect_values(landing.read(), "uri") == sorted(
        [*names, "same name, other record"]
    )


def test_land_ingests_modified_files_without_duplicates_and_records_rejected_lines(
    spark, lake
):
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    file = Path(buffer.path, "collector.jsonl")
    file.parent.mkdir(parents=True)
    # The truncated and malformed lines are synthetic test data.
    chunks = [
        '{"uri": "a"}\n{"uri": "a"}',
        "",
        '\n\n{"uri": "b"}\n{"uri": "c',
        "",
        '"}\nnot json\n{"uri": "a"}\n',
    ]
    for mtime, (chunk, expected_count) in enumerate(zip(chunks, (2, 2, 3, 3, 5)), 1):
        with file.open("a") as writer:
            writer.write(chunk)
        os.utime(file, (mtime, mtime))
        land(buffer, landing)
        assert landing.read().count() == expected_count
    assert collect_values(landing.read(), "uri") == ["a", "a", "a", "b", "c"]
    assert collect_values(read_rejected_lines(landing), "line") == [
        "not json",
        '{"uri": "c',
    ]
    assert collect_rows(
        landing.manifests(LANDED_FILES_SCHEMA), "version", "records", "rejected"
    )[-1] == (5, 5, 1)


def test_compaction_is_crash_safe_and_preserves_concurrent_loads_and_ingestion_history(
    spark, lake, monkeypatch, stop_at
):
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    for uri in "ab":
        buffer.append(captures(spark, {"uri": uri}))
        land(buffer, landing)
    landing.append(captures(spark, {"uri": "c"}), "named")
    with stop_at("earshot.sources.storage.touch"):
        compact(landing)
    assert (
        collect_values(landing.read(), "uri") == list("abc")
        and len(landing.loads()) == 3
    )

    original_write_text = storage.write_text

    def write_with_concurrent_load(*args):
        landing.append(captures(spark, {"uri": "d"}))
        original_write_text(*args)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_text", write_with_concurrent_load)
        assert len(compact(landing)) == 3
    assert collect_values(landing.read(), "uri") == list("abcd")

    replaced_dirs = compact(landing)
    assert len(replaced_dirs) == 5 and all(
        to_local_path(directory).exists() for directory in replaced_dirs
    )
    for directory in replaced_dirs:
        ManagedDirectory(spark, directory).remove()
    compacted_files = list_table_files(landing, "*")
    land(buffer, landing)
    landing.append(captures(spark, {"uri": "c"}), "named")
    assert compact(landing) == [] and list_table_files(landing, "*") == compacted_files
    assert (
        collect_values(landing.read(), "uri") == list("abcd")
        and len(landing.read().inputFiles()) == 1
    )


def test_compaction_reaches_target_size_and_skips_large_files(spark, lake):
    landing = Table(spark, f"{lake.root}/table", {"id": "bigint", "text": "string"})
    target_bytes = 16_000
    df = spark.range(2000).withColumn("text", md5(col("id").cast("string")))
    for _ in range(2):
        landing.append_each(df, (col("id") % 150).cast("string"))
    compact(landing, target_bytes)
    large_files = set(landing.read().inputFiles())
    assert (
        len(large_files) > 1
        and min(collect_values(landing.files(), "size_bytes")) >= target_bytes / 2
    )
    assert_same_rows(landing.read(), df)

    landing.append_each(df.filter("id < 3"), concat(lit("late"), "id"))
    compact(landing, target_bytes)
    assert (
        len(set(landing.read().inputFiles()) - large_files) == 1
        and landing.read().count() == 2003
    )


def test_drain_preserves_buffer_when_append_fails(spark, lake, stop_at):
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    owned_load = buffer.append(captures(spark, {}, {}))
    with stop_at("earshot.sources.storage.touch"):
        drain(buffer, landing, [owned_load])
    assert (buffer.read().count(), landing.read().count()) == (2, 0)
    drain(buffer, landing, [owned_load])
    assert (buffer.read().count(), landing.read().count()) == (0, 2)


def test_land_is_noop_for_missing_or_empty_buffer(spark, lake, tmp_path):
    landing = lake.landing("bluesky_posts")
    assert land(lake.buffer("bluesky_posts"), landing).isEmpty()
    assert land(jsonl_table(spark, str(tmp_path)), landing).isEmpty()
    assert not Path(lake.root).exists()


def test_land_infers_schema_when_buffer_has_none(spark, tmp_path):
    file = tmp_path / "buffer" / "query_hash=00123456" / "a.jsonl"
    file.parent.mkdir(parents=True)
    file.write_text(json.dumps({"count": 1, "odd name": {"a b": [True]}}))
    landing = Table(spark, str(tmp_path / "landing"), None, KEYWORD_PARTITION_COLUMNS)
    land(
        jsonl_table(
            spark, str(tmp_path / "buffer"), partition_by=KEYWORD_PARTITION_COLUMNS
        ),
        landing,
    )
    assert collect_rows(landing.read()) == [(1, {"a b": [True]}, "00123456")]


def test_clean_filters_nulls_before_parsing_timestamps(spark):
    landing_df = captures(
        spark,
        {"uri": "no text", "text": None},
        {"uri": "empty text", "text": ""},
        {"uri": "bad time", "created_at": "yesterday"},
        {"uri": "fetched twice", "like_count": 3},
        {"uri": "fetched twice", "like_count": 3_000_000_000},
    )
    assert collect_rows(
        clean(landing_df, POST_RULES), "uri", "created_at", "like_count"
    ) == [
        ("bad time", None, 0),
        ("empty text", at("2025-03-01"), 0),
        ("fetched twice", at("2025-03-01"), 3_000_000_000),
    ]


def test_cast_columns_returns_null_for_invalid_or_overflowing_values(spark):
    counts_df = create_df(spark, {"count": "string"}, [("12",), ("n/a",), ("9" * 20,)])
    assert collect_values(cast_columns(counts_df, {"count": "bigint"}), "count") == [
        None,
        None,
        12,
    ]


@pytest.mark.parametrize("table", RULES)
def test_deduplication_is_independent_of_row_order_duplicates_and_omitted_details(
    spark, odd_dir, table
):
    landing_df = QueryInputs(spark, odd_dir).read(table)
    rule = RULES[table]
    shuffled_df = (
        landing_df.union(landing_df).repartition(5).sortWithinPartitions(rand(1))
    )
    for omit in ((), BODY_COLUMNS, DETAIL_COLUMNS):
        omitted = set(omit) & set(rule.details)
        assert_same_rows(
            clean(shuffled_df, rule, omit).drop(*omitted),
            clean(landing_df, rule).drop(*omitted),
        )


def test_rebuild_preserves_other_keyword_partitions(spark, lake):
    landing = lake.landing("bluesky_posts")
    trusted = lake.trusted("bluesky_posts")
    landing.append(captures(spark, {}, {"query_hash": TWO}))
    rebuild_trusted(landing, trusted, POST_RULES)
    landing.append(
        captures(spark, {"like_count": 5}, {"query_hash": TWO, "like_count": 5})
    )
    rebuild_trusted(landing, trusted, POST_RULES, [ONE])
    rebuild_trusted(
        Lake(spark, f"{lake.root}/absent").landing("bluesky_posts"), trusted, POST_RULES
    )
    assert dict(collect_rows(trusted.read(), "query_hash", "like_count")) == {
        ONE: 5,
        TWO: 0,
    }


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    trusted = lake.trusted("bluesky_posts")
    trusted.overwrite_partitions(
        clean(
            captures(spark, {"like_count": 2}, {"uri": "q"}, {"query_hash": TWO}),
            POST_RULES,
        )
    )
    unaffected_files = list_table_files(trusted, f"query_hash={TWO}/*")
    updates_df = captures(
        spark,
        {"like_count": 1},
        {"uri": "q", "like_count": 1},
        {"uri": "r"},
        {"uri": "s", "text": None},
    )
    assert collect_rows(merge_into_trusted(updates_df, trusted, POST_RULES)) == [
        (ONE, "q", "updated"),
        (ONE, "r", "inserted"),
    ]
    files_after_merge = list_table_files(trusted, "*")
    assert merge_into_trusted(updates_df, trusted, POST_RULES).isEmpty()
    assert unaffected_files < files_after_merge == list_table_files(trusted, "*")


def test_incremental_updates_read_each_load_once_and_match_full_rebuild(
    spark, lake, odd_dir
):
    landing = lake.landing("bluesky_posts")
    trusted = lake.trusted("bluesky_posts")
    posts_df = QueryInputs(spark, odd_dir).read("bluesky_posts")
    update_trusted(landing, trusted, POST_RULES)
    for bucket in range(2):
        landing.append(posts_df.filter(pmod(F.hash("fetched_at"), lit(2)) == bucket))
        update_trusted(landing, trusted, POST_RULES)
        for file in list_table_files(landing, "*.parquet"):
            file.write_text("deliberately corrupted for the test")
    update_trusted(landing, trusted, POST_RULES)
    assert_same_rows(trusted.read(), clean(posts_df, POST_RULES))


def test_incremental_updates_include_external_files_and_loads_compacted_before_processing(
    spark, lake
):
    landing = lake.landing("bluesky_posts")
    trusted = lake.trusted("bluesky_posts")
    landing.append(captures(spark, {"uri": "a"}))
    update_trusted(landing, trusted, POST_RULES)
    captures(spark, {"uri": "b"}).write.mode("append").parquet(landing.path)
    landing.append(captures(spark, {"uri": "c"}))
    compact(landing)
    update_trusted(landing, trusted, POST_RULES)
    files_after_merge = list_table_files(trusted, "*")
    update_trusted(landing, trusted, POST_RULES)
    assert (
        collect_values(trusted.read(), "uri") == list("abc")
        and list_table_files(trusted, "*") == files_after_merge
    )


def test_merge_recovers_without_data_loss_after_crash_during_partition_overwrite(
    spark, lake, monkeypatch
):
    trusted = lake.trusted("bluesky_posts")
    trusted.overwrite_partitions(clean(captures(spark, {"uri": "stored"}), POST_RULES))

    def crash_between_delete_and_rename(table, df):
        for file in list_table_files(table, "*.parquet"):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite_partitions", crash_between_delete_and_rename)
        merge_into_trusted(captures(spark, {"uri": "new"}), trusted, POST_RULES)
    merge_into_trusted(captures(spark, {"uri": "new"}), trusted, POST_RULES)
    assert collect_values(trusted.read(), "uri") == ["new", "stored"]


def test_partially_deleted_merge_journal_is_not_replayed(spark, lake, monkeypatch):
    trusted = lake.trusted("bluesky_posts")

    def crash_during_remove(directory):
        (to_local_path(directory.path) / APPLIED_MARKER).unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ManagedDirectory, "remove", crash_during_remove)
        merge_into_trusted(captures(spark, {}), trusted, POST_RULES)
    files_after_merge = list_table_files(trusted, "*.parquet")
    apply_pending_merges(trusted)
    assert (
        files_after_merge
        and list_table_files(trusted, "*.parquet") == files_after_merge
    )


@pytest.fixture
def shared_post(spark):
    """Return landing tables with one Bluesky post matching two keywords, its two likes, and a tweet with the same ID."""
    likes = [
        {"post_uri": "p", "actor_did": actor, "query_hash": query_hash}
        for actor in "ab"
        for query_hash in (ONE, TWO)
    ]
    return {
        "bluesky_posts": captures(spark, {"like_count": 9}, {"query_hash": TWO}),
        "bluesky_likes": captures(spark, *likes, table="bluesky_likes"),
        "twitter_posts": captures(spark, {}, table="twitter_posts"),
        "youtube_videos": captures(spark, table="youtube_videos"),
    }


@pytest.fixture
def trusted(shared_post):
    return {name: clean(shared_post[name], RULES[name]) for name in POST_TABLES}


def test_snapshot_deduplicates_posts_per_product_and_rerun_adds_only_new_products(
    spark, lake, trusted
):
    multi_keyword = product("both", ["one", "two"])
    premium = product("premium", ["one"], "premium")
    for plan in (
        plan_of(spark, multi_keyword),
        plan_of(spark, multi_keyword),
        plan_of(spark, multi_keyword, premium),
    ):
        warehouse.append_snapshot(trusted, plan, lake.exploitation, RUN_TIME)
    assert collect_rows(lake.exploitation.read(), "product_id", "source", "likes") == [
        ("both", "bluesky", 2),
        ("premium", "bluesky", 2),
        ("premium", "twitter", 0),
    ]


def test_snapshot_rejects_unknown_network(spark, lake, trusted):
    with pytest.raises(ValueError, match="myspace"):
        warehouse.append_snapshot(
            trusted, plan_of(spark), lake.exploitation, RUN_TIME, ["bluesky", "myspace"]
        )


@pytest.mark.parametrize(("rescore_all", "rows"), [(False, 3), (True, 6)])
def test_snapshots_are_scored_once_unless_rescore_all_is_set(
    spark, lake, trusted, lexicon, rescore_all, rows
):
    plan = plan_of(spark, product("phone", ["one"]))
    for day in (1, 2, 3, 3):
        warehouse.append_snapshot(
            trusted, plan, lake.exploitation, at(f"2025-04-0{day}")
        )
        warehouse.load_warehouse(
            lake.exploitation,
            lake.warehouse,
            lexicon,
            at(f"2025-04-0{day}"),
            rescore_all,
        )
    assert collect_values(lake.warehouse.read(), "sentiment") == ["positive"] * rows


@pytest.mark.parametrize("is_small", [True, False])
def test_post_is_rescored_only_when_text_or_lexicon_changes(
    spark, lake, trusted, lexicon, monkeypatch, is_small
):
    def snapshot_and_load(day: int, text: str, run_lexicon: Lexicon) -> None:
        edited_tables = {
            **trusted,
            "bluesky_posts": trusted["bluesky_posts"].withColumn("text", lit(text)),
        }
        plan = plan_of(spark, product("phone", ["one"], "premium"))
        run_time = at(f"2025-04-0{day}")
        warehouse.append_snapshot(edited_tables, plan, lake.exploitation, run_time)
        warehouse.load_warehouse(
            lake.exploitation, lake.warehouse, run_lexicon, run_time
        )

    monkeypatch.setattr(warehouse, "is_single_wave", lambda scan: is_small)
    snapshot_and_load(1, "good", lexicon)
    with monkeypatch.context() as patch:
        # This stub raises a cast error if any post is rescored.
        patch.setattr(
            "earshot.operators.sentiment.compound_score",
            lambda text, _: text.cast("double"),
        )
        snapshot_and_load(2, "good", lexicon)
    snapshot_and_load(3, "bad", lexicon)
    snapshot_and_load(
        4, "bad", Lexicon(create_df(spark, schemas.LEXICON, [("bad", "word", 2.0)]))
    )
    labels = [
        label
        for *_, label in collect_rows(
            lake.warehouse.read(), "source", "extraction_id", "sentiment"
        )
    ]
    assert labels == [
        "positive",
        "positive",
        "negative",
        "positive",
        *["positive"] * 3,
        "neutral",
    ]


def test_read_product_prunes_loads_outside_date_range(
    spark, lake, trusted, lexicon, monkeypatch
):
    for day in range(4):
        run_time = at("2025-04-01T23:59:59") + timedelta(days=day)
        warehouse.append_snapshot(
            trusted,
            plan_of(spark, product("phone", ["one"])),
            lake.exploitation,
            run_time,
        )
        warehouse.load_warehouse(lake.exploitation, lake.warehouse, lexicon, run_time)
    accessed_paths = []
    original_resolve = storage._resolve
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda spark, path: accessed_paths.append(path)
        or original_resolve(spark, path),
    )
    product_df = warehouse.read_product(
        lake.warehouse, "acme", "phone", date(2025, 4, 2), date(2025, 4, 3)
    )
    assert [
        run_time.day for run_time in collect_values(product_df, "transaction_timestamp")
    ] == [2, 3]
    assert {path.partition("load=")[2][:10] for path in accessed_paths} == {
        "",
        "*",
        "2025-04-02",
        "2025-04-03",
    }


def test_externally_written_snapshots_are_scored_once(spark, lake, lexicon):
    post = {
        "company_id": "acme",
        "product_id": "phone",
        "extraction_id": RUN_TIME,
        "text": "bad",
    }
    create_df(spark, schemas.EXPLOITATION, [post]).write.partitionBy(
        *schemas.PRODUCT_KEY
    ).parquet(lake.exploitation.path)
    for _ in range(2):
        warehouse.load_warehouse(lake.exploitation, lake.warehouse, lexicon, RUN_TIME)
    assert collect_values(lake.warehouse.read(), "sentiment") == ["negative"]


def test_backfill_adds_only_missing_runs_and_preserves_history(
    spark, lake, shared_post, lexicon, stop_at
):
    plan = plan_of(spark, product("phone", ["one"]))
    warehouse.backfill_warehouse(shared_post, plan, lake.warehouse, lexicon)
    new_like = {
        "post_uri": "p",
        "actor_did": "c",
        "fetched_at": at("2025-03-05T23:59:59"),
    }
    new_like_df = captures(spark, new_like, table="bluesky_likes")
    updated_tables = {
        **shared_post,
        "bluesky_likes": shared_post["bluesky_likes"].union(new_like_df),
    }
    warehouse.backfill_warehouse(
        updated_tables, plan, lake.warehouse, lexicon, until=at("2025-03-05T23:59:59")
    )
    assert lake.warehouse.read().count() == 1
    with stop_at("earshot.sources.storage.touch"):
        warehouse.backfill_warehouse(updated_tables, plan, lake.warehouse, lexicon)
    for _ in range(2):
        warehouse.backfill_warehouse(updated_tables, plan, lake.warehouse, lexicon)
    stored_rows = collect_rows(
        lake.warehouse.read(), "extraction_id", "transaction_timestamp", "likes"
    )
    assert stored_rows == [
        (at("2025-03-03"), at("2025-03-03"), 2),
        (at("2025-03-06"), at("2025-03-06"), 3),
    ]


def test_backfill_distributes_long_history_of_few_posts_across_tasks(
    spark, lake, lexicon
):
    # Synthetic data: 4 MB of posts that expand to 400 MB across 100 runs.
    posts = [{"uri": str(i), "text": "x" * 10_000} for i in range(400)]
    daily_likes = [
        {"fetched_at": at("2025-03-02") + timedelta(days=day)} for day in range(100)
    ]
    rows_by_table = {"bluesky_posts": posts, "bluesky_likes": daily_likes}
    landing = {
        name: captures(spark, *rows_by_table.get(name, []), table=name)
        for name in POST_TABLES
    }
    warehouse.backfill_warehouse(
        landing, plan_of(spark, product("phone", ["one"])), lake.warehouse, lexicon
    )

    stored_df = lake.warehouse.read_with_file()
    assert (
        stored_df.count()
        == stored_df.select("uri", "extraction_id").distinct().count()
        == 400 * 100
    )
    assert (
        max(collect_values(stored_df.groupBy("file.file_path").count(), "count"))
        * 10_000
        <= 128 * 1024**2
    )


def test_read_product_prunes_other_product_partitions(spark, lake):
    assert warehouse.read_product(lake.warehouse, "acme", "phone").isEmpty()
    rows = [
        {"company_id": "acme", "product_id": name, "uri": name}
        for name in ("phone", "lamp", "é/[1]", "1")
    ]
    lake.warehouse.append(create_df(spark, schemas.WAREHOUSE, rows))
    for file in list_table_files(lake.warehouse, "product_id=lamp/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    phone_df = warehouse.read_product(lake.warehouse, "acme", "phone")
    assert (
        collect_values(phone_df, "uri") == ["phone"] and len(phone_df.inputFiles()) == 1
    )
    assert collect_values(
        warehouse.read_product(lake.warehouse, "acme", "é/[1]"), "uri"
    ) == ["é/[1]"]
    assert warehouse.read_product(lake.warehouse, "acme", "absent").isEmpty()


def test_batch_run_produces_same_rows_after_crash_at_each_step(
    spark, tmp_path, odd_dir, stop_at
):
    inputs = QueryInputs(spark, odd_dir)
    lake = Lake(spark, str(tmp_path), earlier=inputs)
    lexicon = inputs.lexicon()
    archived = ArchivedResponses(
        inputs.read("api_pages"), inputs.read("caption_tracks"), WATCH_URL
    )
    for step in ("drain", "rebuild_trusted", "append_snapshot", "load_warehouse"):
        with stop_at(f"earshot.plans.batch.{step}"):
            batch.run_batch(lake, inputs.catalog(), lexicon, RUN_TIME, archived)
    for _ in range(2):
        batch.run_batch(lake, inputs.catalog(), lexicon, RUN_TIME, archived)

    expected = run_sql(odd_dir, zones_sql.BATCH_RUN_ALL_PRODUCTS)
    assert_same_rows(lake.warehouse.read().select(*expected.schema.names), expected)
    for table in RULES:
        assert (
            lake.landing(table).read().count()
            == inputs.read(table).count() + archived.records(table).count()
        )
    assert not lake.trusted("youtube_comments").read().isEmpty()

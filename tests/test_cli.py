import os
import shlex

import pytest

from earshot import cli
from earshot.plans.lake import Lake
from earshot.queries import ingestion_sql, streams_sql, zones_sql
from earshot.queries.registry import get_all_queries
from earshot.streaming.topics import FileTopics
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def earshot(spark, odd_dir, tmp_path):
    placeholders = {
        "data": odd_dir,
        "work": tmp_path,
        "catalog": f"--catalog {odd_dir}/companies.parquet",
        "lexicon": f"--lexicon {odd_dir}/sentiment_lexicon.parquet",
        "source": f"--source {odd_dir}/topic_records.parquet",
    }
    return lambda command: cli.main(shlex.split(command.format(**placeholders)), spark)


def test_list_prints_every_query_with_description(earshot, capsys):
    earshot("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_writes_output_and_rejects_unknown_name(
    spark, earshot, odd_dir, tmp_path
):
    earshot("query cleaning_audit --data {data} --output {work}/audit")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit"),
        run_sql(odd_dir, zones_sql.CLEANING_AUDIT),
    )
    with pytest.raises(SystemExit):
        earshot("query absent --data {data}")


def test_query_applies_and_validates_parameters(spark, earshot, odd_dir, tmp_path):
    searches = "'searches={{7: {{term: MEH, since: 2025-03-14}}}}'"
    earshot("query search_posts --data {data} --output {work}/found --set " + searches)
    expected_sql = """SELECT 7 AS search_no, uri FROM post_archive
                  WHERE text ILIKE '%meh%' AND created_at >= '2025-03-14 00:00:00Z'"""
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found").select("search_no", "uri"),
        run_sql(odd_dir, expected_sql),
    )
    with pytest.raises(SystemExit, match="parent_height"):
        earshot("query post_thread --data {data} --set height=2")


def test_search_filters_by_term_and_tags(spark, earshot, odd_dir, tmp_path):
    earshot(
        "search --archive {data}/post_archive.parquet --term good --tags review --limit 2 --output {work}/found"
    )
    expected = run_sql(
        odd_dir,
        "SELECT uri FROM post_archive WHERE text ILIKE '%good%' AND 'review' IN tags",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/found").select("uri"), expected)


def test_compact_preserves_batch_and_streaming_rows(spark, earshot, tmp_path, capsys):
    earshot(
        "ingest-runs --data {data} --lake {work} {catalog} --first-run 2025-03-01 --run-time 2025-04-01"
    )
    earshot("land-live {source} --lake {work} --checkpoint {work}/checkpoint")
    landing = Lake(spark, str(tmp_path)).landing("bluesky_posts")
    rows_before = collect_rows(landing.read())
    capsys.readouterr()
    earshot("compact --landing {work}/landing/bluesky_posts")
    assert (
        len(capsys.readouterr().out.splitlines()) == 2
        and collect_rows(landing.read()) == rows_before
    )


def test_batch_commands_build_lake_for_dashboard_and_exports(spark, earshot, tmp_path):
    earshot(
        "batch --lake {work} {catalog} {lexicon} --data {data} --run-time 2025-04-01"
    )
    lake = Lake(spark, str(tmp_path))
    post_count = lake.warehouse.read().filter("product_id = 'zelphi_phone'").count()
    table_args = "bluesky_posts --landing {work}/landing/bluesky_posts --trusted {work}/trusted/bluesky_posts"
    earshot(f"clean {table_args}")
    earshot(f"merge {table_args}")
    earshot("unify --lake {work} {catalog} --run-time 2025-04-02")
    earshot(
        "score --exploitation {work}/snapshots --warehouse {work}/warehouse {lexicon} --run-time 2025-04-02"
    )
    earshot("backfill --lake {work} {catalog} {lexicon}")
    filter_args = "--company quorvane_labs --product zelphi_phone --first-date 2025-04-01 --last-date 2025-04-02"
    earshot(f"dashboard kpis --lake {{work}} {filter_args} --output {{work}}/kpis")
    assert (
        post_count > 0
        and spark.read.parquet(f"{tmp_path}/kpis").first().total_posts == 2 * post_count
    )

    earshot("tenants --lake {work} --company quorvane_labs --output {work}/tenants")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/tenants")) == [
        ("zelphi_buds",),
        ("zelphi_phone",),
    ]
    earshot("export-documents --lake {work} --target {work}/documents")
    earshot(
        "export-csv twitter_posts --trusted {work}/trusted/twitter_posts --target {work}/csv"
    )
    assert all(
        any(tmp_path.glob(pattern))
        for pattern in ("documents/videos/*/*", "documents/comments/*/*", "csv/*.csv")
    )


def test_ingest_is_idempotent_and_dry_run_writes_nothing(
    spark, earshot, odd_dir, tmp_path
):
    earshot("ingest twitter_posts --data {data}")
    for _ in range(2):
        earshot(
            "ingest twitter_posts --data {data} --lake {work} --run-time 2025-04-01"
        )
    expected = run_sql(odd_dir, ingestion_sql.INGEST_TWITTER_POSTS)
    buffer_df = Lake(spark, str(tmp_path)).buffer("twitter_posts").read()
    assert_same_rows(buffer_df.select(*expected.schema.names), expected)


def test_batch_ingests_only_responses_in_lookback_window(
    spark, earshot, odd_dir, tmp_path
):
    earshot(
        "batch --lake {work} {catalog} --data {data} --incremental --lookback @weekly --run-time 2025-03-17"
    )
    expected = run_sql(
        odd_dir,
        f"""SELECT item->>'uri' AS uri, fetched_at FROM {ingestion_sql.items("bluesky_search", "posts")}
            WHERE fetched_at >= '2025-03-10 00:00:00Z' AND fetched_at < '2025-03-17 00:00:00Z'""",
    )
    landing_df = Lake(spark, str(tmp_path)).landing("bluesky_posts").read()
    assert expected.num_rows > 0
    assert_same_rows(landing_df.select("uri", "fetched_at"), expected)


def test_loads_tiers_and_routes_from_yaml(spark, earshot, tmp_path):
    (tmp_path / "tiers.yaml").write_text(
        'Premium: {schedule: "@daily", networks: [youtube]}'
    )
    (tmp_path / "routes.yaml").write_text(
        'youtube-videos: {in_topic: "youtube-{query_hash}", out_topic: "videos"}'
    )
    earshot("media --data {data} --lake {work} {catalog} --tiers {work}/tiers.yaml")
    assert [path.name for path in tmp_path.glob("exploitation/*/*")] == ["gilded"]
    earshot(
        "normalize-products {source} {catalog} --routes {work}/routes.yaml --sink {work}/out --checkpoint {work}/c"
    )
    assert set(collect_rows(FileTopics(spark, f"{tmp_path}/out").read(), "topic")) == {
        ("videos",)
    }


def test_check_catalog_fails_on_invalid_catalog(earshot, capsys):
    with pytest.raises(SystemExit, match="13 problems"):
        earshot("check-catalog {catalog}")
    assert "unknown_tier" in capsys.readouterr().out


def test_conform_applies_contract_file(spark, earshot, tmp_path):
    (tmp_path / "contract.yaml").write_text(
        "table: posts\ncolumns: [{name: uri, type: int}]"
    )
    earshot(
        "conform --contract {work}/contract.yaml --source {data}/twitter_posts.parquet --output {work}/shaped"
    )
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/shaped"))) == {
        (None,),
        (12,),
    }


def test_land_prints_processed_files_without_deleting_them(
    spark, earshot, tmp_path, capsys
):
    file = tmp_path / "buffer" / "a.jsonl"
    file.parent.mkdir()
    file.write_text('{"uri": "p", "query_hash": "00123456"}\n')
    earshot(
        "land --buffer {work}/buffer --landing {work}/landing/twitter_posts --schema-of twitter_posts"
    )
    assert capsys.readouterr().out.strip() == f"file:{file}" and file.exists()
    landing_df = Lake(spark, str(tmp_path)).landing("twitter_posts").read()
    assert collect_rows(landing_df, "uri", "query_hash") == [("p", "00123456")]


def test_media_publishes_files_to_product_directories(earshot, tmp_path, capsys):
    earshot("media --data {data} --lake {work} {catalog}")
    earshot(
        "copy-files --source {work}/exploitation/007 --prefix 1e5/videos/ --target {work}/flat"
    )
    published_files = sorted(
        os.listdir(tmp_path / "exploitation/007/1e5/videos/youtube")
    )
    assert sorted(os.listdir(tmp_path / "flat")) == published_files != []
    earshot("browse --lake {work} --prefix exploitation/007/1e5/")
    earshot("inventory --lake {work} --prefix flat/")
    stdout = capsys.readouterr().out
    assert "images" in stdout and "video/mp4" in stdout


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        ("capture-firehose {source} {catalog}", "STREAM_FIREHOSE_CAPTURE"),
        ("capture-videos --data {data}", "STREAM_VIDEO_CAPTURE"),
        ("parse-topics {source}", "STREAM_PARSE_TOPICS"),
        ("normalize-products {source} {catalog}", "STREAM_NORMALIZE_PRODUCTS"),
        ("route-sentiment {source} {lexicon}", "STREAM_ROUTE_SENTIMENT"),
        ("live-sentiment {source} {catalog} {lexicon}", "STREAM_LIVE_SENTIMENT"),
        ("dead-letters {source} {catalog} --output {work}/counts", "STREAM_REJECTIONS"),
    ],
)
def test_stream_commands_publish_to_expected_topics(
    spark, earshot, odd_dir, tmp_path, line, statement
):
    earshot(line + " --sink {work}/topics --checkpoint {work}/checkpoint")
    expected = run_sql(odd_dir, getattr(streams_sql, statement)).select(["out_topic"])
    assert collect_rows(
        FileTopics(spark, f"{tmp_path}/topics").read(), "topic"
    ) == collect_rows(expected)


@pytest.mark.parametrize(
    "line",
    [
        "count-events",
        "recent-feed",
        "latest-videos",
        "sentiment-alerts {catalog} {lexicon}",
        "engagement-spikes",
    ],
)
def test_monitor_commands_commit_output_table(earshot, tmp_path, line):
    earshot(line + " {source} --output {work}/table --checkpoint {work}/checkpoint")
    assert list(tmp_path.glob("table/*/_COMMITTED"))


def test_console_sink_prints_output_messages(earshot, capsys):
    earshot("parse-topics {source} --sink console --checkpoint {work}/checkpoint")
    assert "-parsed" in capsys.readouterr().out

"""Tests for the streaming jobs across multiple micro-batches and mid-run restarts."""

import json
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get_json_object, lit

from earshot import schemas
from earshot.operators.catalog import Route
from earshot.plans.lake import Lake
from earshot.queries import streams, streams_sql
from earshot.queries.inputs import QueryInputs
from earshot.queries.registry import get_all_queries, get_sql_statement
from earshot.sources.catalog_file import read_catalog
from earshot.sources.storage import ManagedDirectory
from earshot.streaming import (
    alerts,
    firehose,
    landing,
    monitors,
    normalize,
    polls,
    rejections,
    routing,
    topics,
)
from earshot.streaming.live_catalog import RefreshingCatalog
from earshot.streaming.live_tables import UpsertTable
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import FileTopics, Subscription
from tests.odd_tables import TABLE_SCHEMAS, keyword_hash, product
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)

STREAMING_QUERIES = {
    name: query
    for name, query in vars(streams).items()
    if name.startswith("stream_") and name in get_all_queries()
}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


class FakeBroker:
    """File-backed message broker for publishing test messages."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.folder, self.sent = base_dir / "topics", 0
        self.folder.mkdir()
        self.topics = FileTopics(spark, str(self.folder))

    def send(self, *messages: tuple[str, dict, str]) -> None:
        rows = [
            (topic, 0, offset, None, json.dumps(payload), at(f"2025-03-23T{time}"))
            for offset, (topic, payload, time) in enumerate(messages, self.sent)
        ]
        pq.write_table(
            create_arrow_table(schemas.TOPIC_RECORDS, rows), self.folder / "_draft"
        )
        (self.folder / "_draft").rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, tmp_path)


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, schemas.CATALOG, [(0, "acme", [product("phone", ["zelphi"])])]
    )


def event(collection: str = firehose.POST, rkey: str = "key", **record) -> dict:
    """Build a synthetic firehose event."""
    record = {"createdAt": "1970-01-01T00:00:01Z", **record}
    commit = {
        "operation": "create",
        "collection": collection,
        "rkey": rkey,
        "record": record,
    }
    return {"did": "ann", "kind": "commit", "commit": commit}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_batches_and_restarts_do_not_change_the_result(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    input_dir.mkdir()
    for table in ("companies", "sentiment_lexicon", "caption_tracks"):
        (input_dir / f"{table}.parquet").symlink_to(f"{odd_dir}/{table}.parquet")
    monkeypatch.setattr(
        streams,
        "new_folder",
        lambda spark, label: ManagedDirectory(spark, str(work_dir)),
    )

    # Messages can arrive out of order; polls arrive in fetch order, after the statistics pages.
    messages = pq.read_table(f"{odd_dir}/topic_records.parquet").to_pylist()
    random.Random(2).shuffle(messages)
    pages = pq.read_table(f"{odd_dir}/api_pages.parquet").to_pylist()
    pages.sort(
        key=lambda page: (
            page["endpoint"] != "youtube_stats",
            page["fetched_at"],
            page["page_id"],
        )
    )
    for batch_id in range(3):
        for table, rows in (("topic_records", messages), ("api_pages", pages)):
            (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
            batch_rows = rows[
                len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3
            ]
            pq.write_table(
                create_arrow_table(TABLE_SCHEMAS[table], batch_rows),
                input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        result_df = STREAMING_QUERIES[name](spark, str(input_dir))
        if batch_id == 1:
            delete_last_commit(work_dir / "checkpoint")
    assert_same_rows(
        result_df, run_sql(odd_dir, get_sql_statement(STREAMING_QUERIES[name]))
    )


def test_chained_stages_match_single_job_output(
    spark, broker, catalog, lexicon, tmp_path
):
    broker.send(
        *(
            ("firehose", event(text=text), "10:00:00")
            for text in ("good Zelphi", "bad zelphi", "good other")
        )
    )
    configs = {
        name: StreamRun(str(tmp_path / name))
        for name in ("live", "capture", "normalize", "route")
    }
    direct_sink, chained_sink = (
        FileTopics(spark, str(tmp_path / name)) for name in ("direct", "chained")
    )
    routing.live_sentiment(
        broker.topics, catalog, lexicon, direct_sink, configs["live"]
    ).awaitTermination()
    firehose.capture_firehose(
        broker.topics, catalog, broker.topics, configs["capture"]
    ).awaitTermination()
    normalize.normalize_products(
        broker.topics, catalog, broker.topics, configs["normalize"]
    ).awaitTermination()
    subscription = Subscription("acme-phone-posts")
    routing.route_sentiment(
        broker.topics, lexicon, chained_sink, configs["route"], subscription
    ).awaitTermination()

    messages = collect_rows(direct_sink.read(), "topic", "msg_key", "msg_value")
    assert messages == collect_rows(
        chained_sink.read(), "topic", "msg_key", "msg_value"
    )
    assert [message[:2] for message in messages] == [
        ("product-phone-posts", key) for key in ("negative", "positive")
    ]
    meta = {
        "source": "bluesky-posts",
        "company_id": "acme",
        "product_id": "phone",
        "type": "posts",
    }
    expected = {"uri": "ann", "text": "bad zelphi", "created_at": 1.0}
    assert json.loads(messages[0][2]) == {
        **expected,
        "_meta": {**meta, "query_hash": keyword_hash("zelphi")},
    }


def test_latest_start_skips_backlog_only_on_first_run(spark, broker, tmp_path):
    sink = FileTopics(spark, str(tmp_path / "sink"))
    config = StreamRun(str(tmp_path / "checkpoint"), start="latest")
    for text in ("before", "after", "later"):
        broker.send(*((topic, event(text=text), "10:00:00") for topic in "abc"))
        firehose.parse_topics(
            broker.topics, sink, config, Subscription(("a", "b"))
        ).awaitTermination()
    parsed = collect_rows(sink.read(), "topic", get_json_object("msg_value", "$.text"))
    assert parsed == [
        (f"{topic}-parsed", text) for topic in "ab" for text in ("after", "later")
    ]


def test_backlog_is_batched_and_replay_is_idempotent_across_equivalent_checkpoint_paths(
    spark, broker, tmp_path
):
    source = FileTopics(spark, broker.topics.path, bytes_per_batch=1)
    sink = FileTopics(spark, str(tmp_path / "sink"))
    for text in ("first", "second"):
        broker.send(("a", event(text=text), "10:00:00"))
    for checkpoint in (f"{tmp_path}/checkpoint", f"file://{tmp_path}/checkpoint/"):
        firehose.parse_topics(
            source, sink, StreamRun(checkpoint), Subscription("a")
        ).awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    assert sink.read().count() == len(list((tmp_path / "sink").glob("[!_]*"))) == 2


def test_message_ids_are_unique_across_writers(spark, broker, tmp_path):
    sink = FileTopics(spark, str(tmp_path / "sink"))
    broker.send(*[("a", event(), "10:00:00")] * 3)
    for writer in ("first", "second"):
        config = StreamRun(str(tmp_path / writer))
        firehose.parse_topics(
            broker.topics, sink, config, Subscription("a")
        ).awaitTermination()
    assert (
        len(set(collect_rows(sink.read(), "topic", "msg_partition", "msg_offset"))) == 6
    )


def test_pattern_prefix_is_pushed_down_without_dropping_matching_topics(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    topic_filter = Subscription(pattern=r"bluesky\-.*|youtube-[0-9]+").condition()
    plan = get_executed_plan(
        QueryInputs(spark, data_dir)
        .read("topic_records")
        .filter(topic_filter)
        .select("topic")
    )
    assert (
        "Or(StringStartsWith(topic,bluesky-),StringStartsWith(topic,youtube-))" in plan
    )

    topic_names = ["a", "ab", "abb", "ac", "acd", "a.b", "a|b", "a7", "B", "b", "c"]
    topics_df = create_df(spark, {"topic": "string"}, zip(topic_names))
    escaped_patterns = (r"a\.b", r"a\|b", r"a\d", r"a\.?b")
    for pattern in (
        "ab?",
        "ab*",
        "ab{0,1}",
        "ab+|c",
        "a(b|c)d?",
        "a[|.]b",
        "(?i)b",
        *escaped_patterns,
    ):
        expected = sorted(name for name in topic_names if re.fullmatch(pattern, name))
        assert (
            collect_values(
                topics_df.filter(Subscription(pattern=pattern).condition()), "topic"
            )
            == expected
        )


def test_statistics_pages_are_not_reread_in_later_batches(spark, tmp_path):
    def build_stats_response(views: int) -> dict:
        return {
            "items": [
                {"id": video_id, "statistics": {"viewCount": str(views)}}
                for video_id in "bc"
            ]
        }

    pages_dir = tmp_path / "pages"
    sink = FileTopics(spark, str(tmp_path / "sink"))
    pages_dir.mkdir()
    tracks_df = create_df(spark, schemas.CAPTION_TRACKS, [])
    for batch_id, (video_id, stats_day) in enumerate((("a", 15), ("b", 11), ("c", 12))):
        poll = {"items": [{"id": {"videoId": video_id}}]}
        pages = [
            (
                2 * batch_id,
                "youtube_stats",
                "hash",
                None,
                json.dumps(build_stats_response(stats_day)),
                at(f"2025-03-{stats_day}"),
            ),
            (
                2 * batch_id + 1,
                "youtube_poll",
                "hash",
                None,
                json.dumps(poll),
                at(f"2025-03-2{batch_id}"),
            ),
        ]
        pq.write_table(
            create_arrow_table(schemas.API_PAGES, pages),
            pages_dir / f"{batch_id}.parquet",
        )
        stream_df = topics.stream_files(spark, str(pages_dir), schemas.API_PAGES)
        polls.capture_videos(
            stream_df, lambda: tracks_df, sink, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        (pages_dir / f"{batch_id}.parquet").write_text(
            "deliberately corrupted for the test"
        )
    fields = (
        get_json_object("msg_value", path)
        for path in ("$.videoId", "$.statistics.viewCount")
    )
    assert collect_rows(sink.read(), *fields) == [("b", "15"), ("c", "15")]


def test_messages_are_forwarded_or_rejected_and_rejections_are_counted_once(
    spark, odd_dir, tmp_path
):
    inputs = QueryInputs(spark, odd_dir)
    dlq = rejections.DeadLetterQueue(spark, str(tmp_path / "counts"))
    source = FileTopics(spark, inputs.path("topic_records"))
    sink = FileTopics(spark, str(tmp_path / "sink"))
    for _ in range(2):
        dlq.start(
            source, inputs.catalog(), sink, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    rejected = [json.loads(value) for value in collect_values(sink.read(), "msg_value")]
    counts = Counter((message["topic"], message["reason"]) for message in rejected)
    assert collect_rows(dlq.counts()) == sorted(
        (*key, count) for key, count in counts.items()
    )

    id_columns = list(topics.ORIGIN_COLUMNS.values())
    statements = (
        streams_sql.STREAM_NORMALIZE_PRODUCTS,
        streams_sql.STREAM_ROUTE_SENTIMENT,
    )
    forwarded_ids = {
        row
        for statement in statements
        for row in collect_rows(run_sql(odd_dir, statement).select(id_columns))
    }
    all_ids = sorted(
        [
            *forwarded_ids,
            *(tuple(message[name] for name in id_columns) for message in rejected),
        ]
    )
    assert all_ids == collect_rows(
        inputs.read("topic_records").filter(
            col("topic").isin({row[0] for row in all_ids})
        ),
        *id_columns,
    )


def test_streamed_posts_are_appended_alongside_batch_loads(spark, broker, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.landing("bluesky_posts").append(
        create_df(spark, schemas.LANDING["bluesky_posts"], [{"uri": "batch"}])
    )
    for topic in ("bluesky-00ff00ff", "bluesky-x"):
        broker.send(*((topic, event(rkey=key), "10:00:00") for key in ("k", "")))
    landing.ingest_live_posts(
        broker.topics, lake, StreamRun(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    expected = [
        (None, "00ff00ff"),
        ("at://ann/app.bsky.feed.post/k", "00ff00ff"),
        ("batch", None),
    ]
    assert (
        collect_rows(lake.landing("bluesky_posts").read(), "uri", "query_hash")
        == expected
    )


def test_running_stream_publishes_after_each_batch(spark, broker, tmp_path):
    counter = monitors.EventCounter(spark, str(tmp_path / "count"))
    query = counter.start(
        broker.topics,
        StreamRun(str(tmp_path / "checkpoint"), interval="100 milliseconds"),
    )
    try:
        for expected_count in (1, 2):
            broker.send(("a", {}, "10:00:00"))
            query.processAllAvailable()
            assert collect_values(counter.read(), "events") == [expected_count]
    finally:
        query.stop()


def test_running_stream_refreshes_catalog_and_falls_back_to_last_valid_version(
    spark, broker, tmp_path
):
    catalog_path = tmp_path / "catalog.json"
    sink = FileTopics(spark, str(tmp_path / "sink"))
    versions = [
        json.dumps([{"company_id": "acme", "products": [product("phone", [keyword])]}])
        for keyword in ("old", "new")
    ]
    catalog_path.write_text(versions[0])
    catalog = RefreshingCatalog(
        lambda: read_catalog(spark, str(catalog_path)), max_age=0
    )
    config = StreamRun(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = firehose.capture_firehose(broker.topics, catalog, sink, config)
    try:
        for content in [*versions, "[half saved"]:
            catalog_path.write_text(content)
            broker.send(("firehose", event(text="old and new"), "10:00:00"))
            query.processAllAvailable()
    finally:
        query.stop()
    forwarded = collect_rows(sink.read(), "headers.origin_offset", "headers.keyword")
    assert forwarded == [("0", "old"), ("1", "new"), ("2", "new")]


def test_late_duplicate_with_earlier_timestamp_moves_like_to_earlier_hour(
    spark, broker, tmp_path
):
    spikes = alerts.EngagementSpikes(spark, str(tmp_path / "hours"))
    config = StreamRun(str(tmp_path / "checkpoint"))
    likes = [event(firehose.LIKE, str(i), subject={"uri": "post"}) for i in range(10)]
    metric_columns = ("likes", "previous_total", "spike")

    broker.send(*(("firehose", like, "11:30:00") for like in likes * 2))
    spikes.start(broker.topics, config).awaitTermination()
    assert collect_rows(spikes.read(), *metric_columns) == [(10, 0, True)]
    broker.send(("firehose", likes[0], "10:59:59"), ("firehose", likes[1], "15:00:00"))
    spikes.start(broker.topics, config).awaitTermination()
    broker.send(("other", {}, "16:00:00"))
    spikes.start(broker.topics, config).awaitTermination()
    assert collect_rows(spikes.read(), *metric_columns) == [
        (1, 0, False),
        (9, 1, False),
    ]


def test_sentiment_change_equal_to_threshold_triggers_alert(
    spark, broker, catalog, lexicon, tmp_path
):
    positive_counts = {"10:00:00": 3, "11:00:00": 1, "12:00:00": 2, "14:00:00": 5}
    topic = f"bluesky-{keyword_hash('zelphi')}"
    for time, positive_count in positive_counts.items():
        broker.send(
            *(
                (topic, event(text="good" if i < positive_count else "plain"), time)
                for i in range(5)
            )
        )
    monitor = alerts.SentimentAlerts(spark, str(tmp_path / "hours"))
    monitor.start(
        broker.topics, catalog, lexicon, StreamRun(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    actual = [
        row[1:]
        for row in collect_rows(
            monitor.read(), "hour_start", "avg_score", "previous_score", "alert"
        )
    ]
    assert actual == [
        (0.6, None, False),
        (0.2, 0.6, True),
        (0.4, 0.2, False),
        (1.0, None, False),
    ]


def test_polls_return_videos_newer_than_marker_and_flag_gaps(spark):
    bodies = [
        json.dumps({"items": [{"id": {"videoId": video_id}} for video_id in video_ids]})
        for video_ids in ("ba", "dcb", "", "dc", "gf")
    ]
    pages = [
        (page_id, "youtube_poll", "hash", None, body, at("2025-03-10"))
        for page_id, body in enumerate(bodies)
    ]
    markers_df = create_df(spark, {"query_hash": "string", "marker": "string"}, [])
    new_videos_df = polls.find_new_videos(
        polls.filter_non_empty_polls(create_df(spark, schemas.API_PAGES, pages)),
        markers_df,
    )
    assert collect_rows(
        new_videos_df, "page_id", "list_index", "item.id.videoId", "gap"
    ) == [
        (1, 0, "d", False),
        (1, 1, "c", False),
        (4, 0, "g", True),
        (4, 1, "f", True),
    ]


def test_upsert_table_handles_replays_and_compacts_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"key": "int"}, {"value": "int"}, compact_after=3
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5, 6, 7):
        table.upsert(
            create_df(
                spark, {"key": "int", "value": "int"}, [(batch_id, 0), (-1, -batch_id)]
            ),
            batch_id,
        )
    assert collect_rows(table.read()) == [(-1, -7), *((key, 0) for key in range(8))]
    assert collect_rows(table.read(before=7)) == [
        (-1, -6),
        *((key, 0) for key in range(7)),
    ]
    assert len(list(tmp_path.iterdir())) == 2
    with pytest.raises(ValueError, match="needs a new table"):
        table.upsert(table.read(), 0)


def test_rejects_invalid_config_before_stream_starts(spark, broker, catalog, tmp_path):
    with pytest.raises(ValueError, match="tiktok-clips"):
        routes = {"tiktok-clips": Route("tiktok-{query_hash}")}
        normalize.normalize_products(
            broker.topics, catalog, broker.topics, StreamRun(str(tmp_path)), routes
        )
    with pytest.raises(ValueError, match="yesterday"):
        StreamRun(str(tmp_path), start="yesterday")
    with pytest.raises(ValueError, match="either"):
        Subscription("firehose", pattern=".*")


def test_kafka_source_options_and_column_mapping(spark):
    kafka = topics.KafkaTopics(spark, "broker.example:9092")
    options = kafka.source_options(
        Subscription(("a", "b")), StreamRun("checkpoint", start="latest")
    )
    assert options == {
        "kafka.bootstrap.servers": kafka.servers,
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert (
        kafka.source_options(Subscription(pattern="a-.*"), StreamRun("checkpoint"))[
            "subscribePattern"
        ]
        == "a-.*"
    )

    schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    kafka_df = create_df(
        spark,
        {**schema, "timestamp": "timestamp"},
        [(b"k", "é".encode(), "a", 1, 7, at("2025-03-10"))],
    )
    inbound_df = topics.from_kafka(kafka_df)
    assert inbound_df.dtypes == list(schemas.TOPIC_RECORDS.items())
    outbound_df = topics.to_kafka(
        topics.to_messages(
            inbound_df, lit("b"), "msg_value", "msg_key", {"from": "msg_offset"}
        )
    )
    assert collect_rows(outbound_df) == [
        ("b", "k", "é", [{"key": "from", "value": b"7"}])
    ]

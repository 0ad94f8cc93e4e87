import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from earshot.operators import influence, threads
from earshot.schemas import POST_ARCHIVE
from tests.support import at, get_executed_plan, create_df, collect_rows


def archive(spark, parents):
    return create_df(
        spark,
        POST_ARCHIVE,
        [{"uri": uri, "parent_uri": parent} for uri, parent in parents.items()],
    )


def test_resolve_thread_roots_handles_deep_chains_orphans_and_cycles(spark):
    chain = {f"c{depth}": f"c{depth - 1}" if depth else None for depth in range(300)}
    edge_cases = {
        "orphan": "gone",
        "child": "orphan",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "below": "x",
    }
    actual = {
        uri: rest
        for uri, *rest in collect_rows(
            threads.resolve_thread_roots(archive(spark, chain | edge_cases))
        )
    }
    assert actual == {
        **{f"c{depth}": ["c0", depth, 300, "complete"] for depth in range(300)},
        "orphan": ["orphan", 0, 2, "orphan"],
        "child": ["orphan", 1, 2, "orphan"],
        **dict.fromkeys(["self", "x", "y", "z", "below"], [None, None, None, "loop"]),
    }


def test_post_thread_respects_depth_limits_and_excludes_siblings(spark):
    posts = archive(
        spark,
        {"a": None, "b": "a", "c": "b", "sibling": "b", "d": "c", "e": "d", "f": "e"},
    )
    anchors = create_df(spark, {"uri": "string"}, [("c",), ("c",), ("unknown",)])
    thread = threads.post_thread(posts, anchors, depth=2, parent_height=1)
    expected = [("c", level, uri) for level, uri in enumerate("bcde", -1)]
    assert collect_rows(thread, "anchor_uri", "level", "uri") == expected


def test_post_thread_scans_archive_three_times_and_splits_skewed_parent(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    parents = {str(i): "hot" if i % 3 == 0 else str(i - 1) for i in range(3000)}
    archive(spark, {"hot": None, **parents}).write.parquet(f"{tmp_path}/whole_archive")
    posts = spark.read.parquet(f"{tmp_path}/whole_archive")
    plans = []
    max_partition_fractions = []
    materialize = threads.materialize

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        partition_counts = [
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        ]
        if label == "thread" and sum(partition_counts) >= 1000:
            max_partition_fractions.append(
                max(partition_counts) / sum(partition_counts)
            )
        return materialize(df, label)

    monkeypatch.setattr(threads, "materialize", materialize_spy)
    thread = threads.post_thread(
        posts, posts.filter("uri = 'hot'"), depth=6, parent_height=10, min_piece_rows=50
    )
    assert "".join([*plans, get_executed_plan(thread)]).count("/whole_archive") == 3
    assert (
        thread.count() == 3001
        and len(max_partition_fractions) == 3
        and max(max_partition_fractions) < 0.4
    )


def test_post_in_cycle_gets_nearest_level_preferring_negative_on_tie(spark):
    posts = archive(spark, {"a": "d", "b": "a", "c": "b", "d": "c"})
    thread = threads.post_thread(
        posts, posts.filter("uri = 'a'"), depth=5, parent_height=5
    )
    assert collect_rows(thread, "uri", "level") == [
        ("a", 0),
        ("b", 1),
        ("c", -2),
        ("d", -1),
    ]


def test_aqe_splits_skewed_conversation_and_parent_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = expr("md5(string(if(id % 3 = 0, 0, id - 1)))")
    posts = spark.range(9000).withColumns(
        {
            **dict.fromkeys(["uri", "author"], expr("md5(string(id))")),
            **dict.fromkeys(
                ["parent_uri", "conversation_id", "reply_to_author", "root_uri"],
                skewed_key,
            ),
            **dict.fromkeys(["created_at", "depth", "status"], col("id")),
        }
    )
    for joined_df in (
        threads.get_conversation_replies(posts, 5),
        threads._init_ancestor_pointers(posts),
        threads._advance_ancestor_pointers(posts, posts),
    ):
        assert "skew=true" in get_executed_plan(joined_df)


def test_conversation_limit_keeps_latest_replies(spark):
    conversation = {
        "conversation_id": "root",
        "author": "ann",
        "reply_to_author": "ann",
    }
    replies = [
        {"uri": f"reply{day}", "created_at": at(f"2025-03-0{day}"), **conversation}
        for day in (1, 2, 3)
    ]
    posts = create_df(spark, POST_ARCHIVE, [{"uri": "root", **conversation}, *replies])
    assert collect_rows(
        threads.get_conversation_replies(posts, limit=2), "place", "uri"
    ) == [(1, "reply3"), (2, "reply2")]


def test_influence_matches_matrix_pagerank_with_chunked_adjacency_lists(spark):
    num_accounts = 20
    edges = [(0, author) for author in range(1, num_accounts)] + [
        (liker, liker * 3 % 7 + 12) for liker in range(1, 12)
    ]
    matrix = np.zeros((num_accounts, num_accounts))
    for liker, author in edges:
        matrix[author, liker] = 1
    matrix[:, matrix.sum(axis=0) == 0] = 1
    expected = np.full(num_accounts, 1 / num_accounts)
    for _ in range(4):
        expected = 0.15 / num_accounts + 0.85 * (matrix / matrix.sum(axis=0)) @ expected

    edges_df = create_df(
        spark,
        {"liker": "string", "author": "string"},
        [(f"{a:02}", f"{b:02}") for a, b in edges],
    )
    ranks = collect_rows(
        influence.rank_accounts(edges_df, iterations=4, links_per_row=3),
        "account",
        "influence",
    )
    assert [value for _, value in ranks] == pytest.approx(expected.tolist())

import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id, when

from earshot.llm import joins
from earshot.llm.batches import rebatch_by_key
from earshot.llm.components import connected_components
from earshot.llm.corpus import deduplicate_by_id, without
from tests.llm.support import documents, compute_reference_components
from tests.support import get_executed_plan, create_df, collect_rows, collect_values

SHUFFLE_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_fraction(df) -> float:
    counts = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure({**SHUFFLE_JOIN_CONFIG, "spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") < 4000, -1).otherwise(col("id") % 1500)
    )
    group_min_df = joins.with_group_min(skewed_df, ["key"], "id")
    group_stats = {
        key: (min_id, size)
        for key, min_id, size in collect_rows(
            group_min_df, "key", "leader", "group_size"
        )
    }
    assert (group_stats[-1], group_stats[1000], group_stats[0]) == (
        (0, 4000),
        (4000, 2),
        (4500, 1),
    )
    joined_df = joins.salted_join(
        skewed_df,
        create_df(spark, {"key": "bigint", "name": "string"}, [(-1, "hot")]),
        ["key"],
        "id",
    )
    assert collect_values(joined_df, "name") == [None] * 2000 + ["hot"] * 4000
    assert (
        get_max_partition_fraction(group_min_df.filter("leader >= 0")) < 0.2
        and get_max_partition_fraction(joined_df) < 0.2
    )


def test_id_exclusion_gives_same_result_with_and_without_broadcast(
    spark, configure, monkeypatch
):
    configure(SHUFFLE_JOIN_CONFIG)
    docs = spark.range(9).selectExpr("'text' AS text", "id AS doc_id")
    for threshold, is_broadcast in ((10**6, True), (1, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", threshold)
        filtered_df = without(docs, docs.filter("doc_id > 1"))
        assert (
            collect_rows(filtered_df) == [("text", 0), ("text", 1)]
            and ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast
        )


def test_id_exclusion_is_exact_across_int64_range(spark):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        31,
        32,
        63,
        64,
        127,
        2**32,
        2**63 - 2,
        2**63 - 1,
    ]
    docs = documents(spark, dict.fromkeys(ids)).withColumns(
        dict.fromkeys(["block", "bits"], lit("extra"))
    )
    for parity in (0, 1):
        excluded_df = documents(spark, dict.fromkeys([*ids[parity::2], None, 5]))
        assert (
            collect_values(without(docs, excluded_df), "doc_id") == ids[1 - parity :: 2]
        )


def test_id_exclusion_avoids_shuffle_when_id_list_exceeds_broadcast_threshold(
    spark, configure, monkeypatch
):
    configure(SHUFFLE_JOIN_CONFIG)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8000)
    docs = spark.range(6400).selectExpr("'text' AS text", "id AS doc_id")
    filtered_df = without(docs, docs.filter("doc_id % 3 = 0"))
    assert (
        filtered_df.count() == 4266
        and "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    schema = {"text": "string", "doc_id": "bigint", "row": "map<string, int>"}
    rows = [
        ("a", 1, {}),
        ("b", 1, {"k": 1}),
        (None, 1, {}),
        ("c", 2, None),
        ("c", 2, None),
        ("d", None, {}),
    ]
    assert collect_rows(deduplicate_by_id(create_df(spark, schema, rows))) == [
        ("b", 1, [("k", 1)]),
        ("c", 2, None),
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [position * 37 % 101 for position in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 501),
        (501, 500),
    ]
    edges_df = create_df(
        spark,
        {"node": "bigint", "root": "bigint"},
        [(max(edge), min(edge)) for edge in edges],
    )
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_rows(connected_components(edges_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2, 2], [], [2, 3, 4], [4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]

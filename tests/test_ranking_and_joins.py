import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    desc_nulls_last,
    lag,
    length,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from earshot.operators.joins import (
    broadcast_if_small,
    collect_if_small,
    flag_bloom_matches,
    held_in_place,
    lookup_join,
    make_key_prefilter,
    bloom_prefilter,
)
from earshot.operators.ranking import (
    keep_max_per_key,
    with_row_number,
    top_n_per_group,
    with_lag,
)
from earshot.operators.skew import SALT_COLUMN, HotKeys, repartition_for_replication
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
    collect_values,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows are in group 'hot' and some have a null group."""
    group = when(col("id") % 2 == 0, "hot").when(
        col("id") % 7 != 0, (col("id") % 501).cast("string")
    )
    return spark.range(6000).select(
        "id", group.alias("group"), nullif(F.hash("id") % 9, lit(0)).alias("value")
    )


def get_max_partition_fraction(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_keep_max_per_key_returns_one_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("k", 1, "😀"),
        ("k", 1, "\uffee"),
        ("k", None, "😀😀"),
        ("k", 1, None),
        ("n", None, None),
        ("n", None, None),
    ]
    df = create_df(spark, {"key": "string", "count": "int", "text": "string"}, rows)
    assert collect_rows(keep_max_per_key(df, ["key"], ["count", "text"])) == [
        ("k", 1, "😀"),
        ("n", None, None),
    ]


@pytest.mark.parametrize("by", [["group"], []])
def test_row_number_and_top_n_match_window_function(skewed, by):
    order_by = [desc_nulls_last("value"), "id"]
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_same_rows(with_row_number(skewed, by, order_by), expected)
    for limit in (3, 1500):
        assert_same_rows(
            top_n_per_group(skewed, by, order_by, limit),
            expected.filter(col("place") <= limit),
        )


def test_with_row_number_distributes_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert get_max_partition_fraction(with_row_number(skewed, ["group"], ["id"])) < 0.3


def test_with_lag_matches_window_function(skewed):
    df = skewed.dropna(subset="group")
    expected = df.withColumn(
        "previous", lag("value").over(Window.partitionBy("group").orderBy("id"))
    )
    assert_same_rows(with_lag(df, ["group"], ["id"], "value"), expected)


def test_dimension_is_broadcast_only_within_row_limit(spark, skewed, configure):
    configure(NO_BROADCAST_CONFIG)
    dimension_df = spark.range(10).select("id", lit("x").alias("name"))
    broadcast_join_df, shuffle_join_df = (
        skewed.join(broadcast_if_small(dimension_df, max_rows), "id")
        for max_rows in (10, 9)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)


def test_collect_if_small_stops_fetching_once_byte_limit_is_exceeded(
    spark, monkeypatch
):
    df = spark.range(1000).withColumn("text", lit("x" * 1000))
    fetched_tables = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: fetched_tables.append(to_arrow(self)) or fetched_tables[-1],
    )
    monkeypatch.setattr("earshot.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    assert collect_if_small(df) is None and fetched_tables[0].num_rows == 10
    assert collect_if_small(df.limit(9)).shape == (9, 2)


def test_key_prefilter_applies_only_within_key_limit(spark, skewed):
    filtered_df, unfiltered_df = (
        make_key_prefilter(spark.range(10), max_keys)(skewed) for max_keys in (10, 9)
    )
    assert (filtered_df.count(), unfiltered_df.count()) == (10, 6000)


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 7)
    assert collect_values(bloom_prefilter(df, keys_df, "id"), "id") == list(
        range(0, 5000, 7)
    )
    assert collect_rows(flag_bloom_matches(df, keys_df, "id", "flag")) == [
        (i, i % 7 == 0) for i in range(5000)
    ]
    monkeypatch.setattr("earshot.operators.joins.SIEVE_CELL_BITS", 2)
    assert set(collect_values(bloom_prefilter(df, keys_df, "id"), "id")) > set(
        range(0, 5000, 7)
    )


def test_join_to_cached_partitioned_table_shuffles_only_other_side(
    spark, skewed, configure
):
    configure(NO_BROADCAST_CONFIG)
    with held_in_place(skewed, ["id"]) as cached_df:
        plan = get_executed_plan(
            cached_df.join(spark.range(10).selectExpr("id * 2 AS id"), "id")
        )
    assert plan.count("ENSURE_REQUIREMENTS") <= 1 and "SortMergeJoin" in plan
    assert "Exchange" not in plan.partition("InMemoryTableScan")[0]


def test_lookup_join_allows_aqe_skew_optimization(skewed, configure):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed, skewed.groupBy("group").count(), ["group"])
    )


def test_only_hot_keys_are_salted(skewed):
    salt_counts = (
        HotKeys(skewed, ["group"], min_piece_rows=500)
        .salt(skewed)
        .groupBy("group")
        .agg(countDistinct(SALT_COLUMN))
    )
    assert [
        (group, count) for group, count in collect_rows(salt_counts) if count > 1
    ] == [("hot", 6)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, skewed, configure, how
):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    owners = [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("absent", 5)]
    owners_df = create_df(spark, {"group": "string", "owner": "int"}, owners)
    salted_df = HotKeys(skewed, ["group"], min_piece_rows=10).join(
        skewed, owners_df, how
    )
    assert_same_rows(salted_df, skewed.join(owners_df, "group", how))
    assert get_max_partition_fraction(salted_df) < 0.4


def test_repartition_for_replication_bounds_partition_size_regardless_of_row_count(
    spark,
):
    schema = {"key": "string", "number": "int", "text": "string", "copies": "int"}
    key_specs = [
        ("wide", 2000, 2),
        ("old", 0, 80),
        (None, 100, 10),
        ("unwanted", 100, 0),
    ]
    for num_rows in (500, 2000):
        rows = [
            (key, i, "x" * width, copies)
            for key, width, copies in key_specs
            for i in range(num_rows)
        ]
        rows += [(f"small {i % 50}", i, None, 1) for i in range(num_rows)]
        df = create_df(spark, schema, [*rows, rows[0]])
        repartitioned_df = repartition_for_replication(
            df, ["key"], col("copies"), max_task_bytes=500_000
        )
        assert collect_rows(repartitioned_df) == collect_rows(df)

        partition_assignments = repartitioned_df.withColumn(
            "task", spark_partition_id()
        )
        replicated_size = F.sum(
            col("copies") * (zeroifnull(length("text")) + 50)
        ).alias("size")
        partition_sizes = collect_values(
            partition_assignments.groupBy("task").agg(replicated_size), "size"
        )
        assert 350_000 < min(partition_sizes) and max(partition_sizes) < 650_000
        assert partition_assignments.select("key", "task").distinct().count() < len(
            key_specs
        ) + 50 + len(partition_sizes)
    assert repartition_for_replication(
        create_df(spark, schema, []), ["key"], col("copies")
    ).isEmpty()

"""Tests for connected components on skewed graphs, where a hub's edges must not all go to a single task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from earshot.llm import components
from tests.support import create_df, collect_rows

LEAF_NODES = range(10, 1210)
HUB_NODE = 5000


@pytest.mark.parametrize(
    "links",
    [
        [(HUB_NODE, leaf) for leaf in LEAF_NODES],
        [(leaf, root) for leaf in LEAF_NODES for root in (1, 2)],
    ],
    ids=["one node with many roots", "many nodes between two roots"],
)
def test_each_step_distributes_hub_edges_across_partitions(
    spark, configure, monkeypatch, links
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    max_partition_sizes = []

    def track_partition_sizes(step):
        def wrapper(df):
            result = step(df)
            partition_ids = result.select(
                spark_partition_id().alias("task"), *result.columns
            ).toPandas()["task"]
            max_partition_sizes.append(partition_ids.value_counts().max())
            return result

        return wrapper

    for name in ("_follow_roots", "_merge_roots"):
        monkeypatch.setattr(
            components, name, track_partition_sizes(getattr(components, name))
        )
    roots = components.connected_components(
        create_df(spark, {"node": "bigint", "root": "bigint"}, links)
    )
    min_node, *other_nodes = sorted({node for link in links for node in link})
    assert collect_rows(roots) == [(node, min_node) for node in other_nodes]
    assert max(max_partition_sizes) < len(links) / 5

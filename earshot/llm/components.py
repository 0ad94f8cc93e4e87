"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    when,
)

from earshot.llm.joins import SALT, salted_join, with_salt
from earshot.sources.scratch import IterationCheckpointer


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``root``.

    The minimum nodes themselves have no output row. The iteration count is logarithmic in component size and the edge
    count never increases. Each iteration is checkpointed to shared storage and kept until the next one is written.
    """
    checkpointer = IterationCheckpointer("links")
    links = checkpointer.store(
        links.withColumns({"origin": F.hash("node", "root"), "changed": lit(True)})
    )
    while not links.filter("changed").isEmpty():
        links = checkpointer.store(_merge_roots(_follow_roots(links)))
    return links.drop("origin", "changed")


def _follow_roots(links: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its root's minimum parent, if it has one."""
    parents = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("parent")
    )
    return salted_join(links, parents, ["root"], "origin").select(
        "node",
        coalesce("parent", "root").alias("root"),
        col("parent").isNotNull().alias("changed"),
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """Run the small-star step: keep each node's minimum root and link its other roots to that one.

    To limit skew, roots are salted into buckets and linked to their bucket's minimum, so only the bucket minimums of a
    high-degree node end up in one task. Many nodes may emit the same edge. These duplicates have different ``origin``
    values, which spreads them across partitions in the next join.
    """
    aggregations = collect_set("root").alias("roots"), F.max("changed").alias("changed")
    buckets = with_salt(links, "root").groupBy("node", SALT).agg(*aggregations)
    roots = buckets.select(
        "node",
        "changed",
        array_min("roots").alias("first"),
        explode("roots").alias("root"),
    )
    roots_with_min = roots.withColumn(
        "least",
        F.min("first").over(Window.partitionBy("node", nullif("root", "first"))),
    )
    is_non_min_root = col("root") != col("least")
    return roots_with_min.select(
        F.hash("node", "root").alias("origin"),
        when(is_non_min_root, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        (col("changed") | is_non_min_root).alias("changed"),
    )

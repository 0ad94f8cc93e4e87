"""Broker activity for the stream monitoring page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, timestamp_seconds

from earshot.functions.times import period_start
from earshot.operators.ranking import top_n_per_group
from earshot.schemas import TOPIC_RECORDS

FEED_COLUMNS = {
    name: TOPIC_RECORDS[name]
    for name in ("topic", "msg_partition", "msg_offset", "msg_time", "msg_value")
}


def get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the latest messages across all topics, with their 1-based rank as ``place``."""
    order = [
        desc(name) for name in ("msg_time", "topic", "msg_partition", "msg_offset")
    ]
    return top_n_per_group(messages.select(*FEED_COLUMNS), [], order, limit).select(
        "place", *FEED_COLUMNS
    )


def cumulative_events(
    messages: DataFrame, tick_seconds: int = 1, points: int = 2000
) -> DataFrame:
    """Return the running message count for the last ``points`` non-empty time buckets.

    Totals are computed by subtracting from the grand total, so the window only processes the retained buckets.
    """
    tick = timestamp_seconds(period_start("msg_time", tick_seconds)).alias("tick")
    tick_counts = messages.groupBy(tick).agg(count("*").alias("events"))
    grand_total = messages.agg(count("*")).scalar()
    later_events = F.sum("events").over(Window.orderBy(desc("tick"))) - col("events")
    latest_ticks = (
        tick_counts.orderBy(desc("tick"))
        .limit(points)
        .withColumn("later", later_events)
    )
    return latest_ticks.select(
        "tick", "events", (grand_total - col("later")).alias("cumulative_events")
    )

"""Skew-resistant deduplication and ranking operators that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from earshot.functions.columns import ColumnOrName
from earshot.sources.scratch import materialize


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key, with nulls lowest. Other columns are dropped.

    Partial aggregation means each task shuffles one candidate per key regardless of the number of duplicates. Every
    non-key output column is part of the ordering, so the result does not depend on input order.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = with_row_number(df, group_by, order_by)
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, a 1-based, 64-bit row number within each group, for groups of any size.

    A window would sort each group in one task. Instead, rows are range-partitioned so a large group spans partitions.
    The row number is the group-relative position in the partition plus the group's row count in earlier partitions.
    The partitions are materialized first because Spark samples the range boundaries and both reads must agree on them.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    position_columns = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    partitioned = materialize(
        sorted_df.withColumns(position_columns), "sorted"
    ).withColumn("_group", struct(lit(0), *group_by))

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("rows").over(preceding_window), lit(0)) - col("first") + 1
    offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(F.min("_position").alias("first"), count("*").alias("rows"))
        .select("_slice", "_group", offset.alias("_shift"))
    )
    row_number = col("_position") + col("_shift")
    return partitioned.join(offsets, ["_slice", "_group"]).select(
        *df.columns, row_number.alias("place")
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    column: str,
) -> DataFrame:
    """Add ``previous``, the value of ``column`` in the group's preceding row. Like ``lag``, but for any group size."""
    numbered = with_row_number(df, group_by, order_by)
    lagged = numbered.select(
        *group_by, (col("place") + 1).alias("place"), col(column).alias("previous")
    )
    return numbered.join(lagged, [*group_by, "place"], "left").select(
        *df.columns, "previous"
    )

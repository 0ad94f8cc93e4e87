"""Mitigate data skew by salting hot keys.

Adaptive query execution (AQE) splits a partition only when its size in bytes is large. When each row causes expensive
downstream work, such as replication to every past run, a hot key creates a straggler well below that threshold, so
keys are split by their share of the rows instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from earshot.operators.joins import broadcast_if_small

SALT_COLUMN = "_salt"

# Lower bound on the target rows per split, and upper bound on the target number of splits (tasks) per job.
MIN_ROWS_PER_SPLIT = 20_000
MAX_SPLITS = 20_000

# Bounds on the uncompressed size of one task's replicated rows. Within them, each core gets one task.
MIN_TASK_BYTES = 8 * 1024**2
MAX_TASK_BYTES = 128 * 1024**2


def is_single_wave(scan: DataFrame) -> bool:
    """Return whether a scan has at most one task per core. If so, its largest file dominates and a shuffle is cheap."""
    return (
        scan.rdd.getNumPartitions() <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_for_replication(
    df: DataFrame,
    keys: Sequence[str],
    num_copies: Column,
    max_task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Repartition stored rows by key for a partitioned write that first replicates each row ``num_copies`` times.

    A write task sorts all its replicated rows, but AQE sees only the compressed originals. Each key is therefore
    assigned a contiguous byte range by its replicated size, and the total is divided into equal partitions of at most
    about ``max_task_bytes``: a hot key spans several, and small keys share one. All copies of a row stay together.
    """
    keyed = df.withColumn("_key", struct(*keys))
    key_sizes = keyed.groupBy("_key").agg(
        greatest(F.sum(num_copies * _estimate_row_bytes(df)), lit(1)).alias("_size")
    )
    # The window has only one row per key. The always-true partition expression just avoids the no-partition warning.
    cumulative_window = Window.partitionBy(col("_size") > 0).orderBy("_key")
    key_ranges = broadcast_if_small(
        key_sizes.withColumn(
            "_start", F.sum("_size").over(cumulative_window) - col("_size")
        )
    )
    total_bytes = key_ranges.agg(F.sum("_size")).first()[0] or 1

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_bytes / max_task_bytes),
        min(math.ceil(total_bytes / MIN_TASK_BYTES), num_cores),
    )
    byte_offset = col("_start") + pmod(xxhash64(*df.columns), "_size")
    partition_id = (byte_offset / math.ceil(total_bytes / num_partitions)).cast("int")
    return (
        keyed.join(key_ranges, "_key")
        .select(*df.columns, partition_id.alias(SALT_COLUMN))
        .repartitionById(num_partitions, SALT_COLUMN)
        .drop(SALT_COLUMN)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as its string bytes plus a fixed overhead per column."""
    string_columns = (
        name for name, dtype in df.dtypes if dtype in ("string", "array<string>")
    )
    return octet_length(concat_ws("", *string_columns)).cast("bigint") + 12 * len(
        df.columns
    )


class HotKeys:
    """The keys that hold more than one task's share of the rows, and the number of splits for each.

    ``df`` only needs the key columns with roughly the right distribution, so a cheap proxy is enough; a poor estimate
    affects performance but never results. At most ``MAX_SPLITS`` keys are kept, which bounds the broadcast size.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        min_piece_rows: int = MIN_ROWS_PER_SPLIT,
    ) -> None:
        spark = df.sparkSession
        num_splits = min(4 * spark.sparkContext.defaultParallelism, MAX_SPLITS)
        # The rollup's grand total sorts first, so one pass gives both the largest keys and the total row count.
        key_counts = (
            df.rollup(struct(*keys).alias("key"))
            .count()
            .orderBy(desc("count"))
            .limit(num_splits + 1)
        )
        rows_per_split = greatest(
            F.max("count").over(Window.partitionBy()) / num_splits, lit(min_piece_rows)
        )
        split_counts = key_counts.withColumn(
            "_ways", ceil(col("count") / rows_per_split)
        )
        hot_keys = split_counts.filter(
            col("key").isNotNull() & (col("_ways") > 1)
        ).select("key.*", "_ways")
        # Collect eagerly so that both sides of a join use the same split counts.
        collected = hot_keys.toArrow()
        self._hot = (
            broadcast(spark.createDataFrame(collected, hot_keys.schema))
            if collected.num_rows
            else None
        )
        self._keys = list(keys)

    def salt(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add ``SALT_COLUMN``: a hash bucket of the ``by`` columns (default: all) for hot keys, and 0 for other keys."""
        salt = pmod(xxhash64(*(by or df.columns)), "_ways")
        return self._with_ways(df).withColumn(SALT_COLUMN, salt).drop("_ways")

    def join(self, facts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Salt ``facts`` and join on the keys, replicating the hot-key rows of ``other`` once per salt value."""
        return self.join_salted(self.salt(facts), other, how)

    def join_salted(
        self, salted: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, but for facts that are already salted."""
        replicated = self._with_ways(other).withColumn(
            SALT_COLUMN, explode(sequence(lit(0), col("_ways") - 1))
        )
        return salted.join(
            replicated.drop("_ways"), [*self._keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def balance(self, df: DataFrame) -> DataFrame:
        """Rebalance by key for a partitioned write, spreading hot keys across several partitions."""
        return (
            self.salt(df).hint("rebalance", *self._keys, SALT_COLUMN).drop(SALT_COLUMN)
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        if self._hot is None:
            return df.withColumn("_ways", lit(1))
        return df.join(self._hot, self._keys, "left").fillna({"_ways": 1})

"""Join helpers that handle skewed keys and dimensions too large to broadcast."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024**2
SIEVE_CELL_BITS = 20


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect to an Arrow table, or return None if over the row or byte limit. At most one excess row is fetched."""
    with_row_bytes = df.limit(max_rows + 1).withColumn(
        "_own", octet_length(to_json(struct("*")))
    )
    # The constant partition key only suppresses the unpartitioned window warning; the limit already bounds the window.
    cumulative_window = Window.partitionBy(isnull("_own")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_cumulative_bytes = with_row_bytes.withColumn(
        "_bytes", F.sum("_own").over(cumulative_window)
    )
    table = (
        with_cumulative_bytes.filter(col("_bytes") - col("_own") <= MAX_BROADCAST_BYTES)
        .drop("_own")
        .toArrow()
    )
    is_small = (
        table.num_rows <= max_rows
        and (pc.max(table["_bytes"]).as_py() or 0) <= MAX_BROADCAST_BYTES
    )
    return table.drop_columns("_bytes") if is_small else None


def _try_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    table = collect_if_small(df, max_rows)
    return (
        None
        if table is None
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension if its measured size allows; otherwise rebalance it for a skew-tolerant shuffle join."""
    broadcast_df = _try_broadcast(df, max_rows)
    return _rebalance(df) if broadcast_df is None else broadcast_df


def make_key_prefilter(
    keys: DataFrame, max_keys: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters a large table to the given keys before a shuffle, using a broadcast semi join.

    The transform is a no-op if the keys are too large to broadcast.
    """
    broadcast_keys = _try_broadcast(keys, max_keys)
    return lambda df: (
        df
        if broadcast_keys is None
        else df.join(broadcast_keys, keys.columns, "left_semi")
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table that has one row per key and grows with the data."""
    return facts.join(_rebalance(lookup), list(keys), how)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, using a Bloom filter to avoid shuffling ``df``.

    Matching rows are never dropped. The filter has at most ``2 ** SIEVE_CELL_BITS`` words, which bounds the broadcast
    size. The false positive rate grows with the number of keys.
    """
    return df.join(*_build_bloom_filter(keys_df, key_col), "left_semi")


def flag_bloom_matches(
    df: DataFrame, keys_df: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Keep all rows, and flag those that :func:`bloom_prefilter` would keep."""
    joined = df.join(*_build_bloom_filter(keys_df, key_col), "left")
    return joined.withColumn(flag_col, col("_bits").isNotNull()).drop("_cell", "_bits")


@contextmanager
def held_in_place(stored: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Repartition, sort and cache a materialized table so repeated joins on ``keys`` shuffle only the other side.

    If an executor is lost, its cached partitions are recomputed from storage.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        stored.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # Spark only reuses the partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _build_bloom_filter(keys_df: DataFrame, key_col: str) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(key_col)
    word_index = shiftrightunsigned(key_hash, 64 - SIEVE_CELL_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitset = keys_df.groupBy(word_index.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return broadcast(bitset), (word_index == col("_cell")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )


def _rebalance(df: DataFrame) -> DataFrame:
    # AQE splits a skewed join partition only if both inputs come directly from a shuffle. An input just aggregated on
    # the join keys does not, because the join reuses its partitioning. Rebalancing discards that partitioning.
    return df.hint("rebalance")

"""Skew-tolerant joins built from plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from earshot.operators.joins import MAX_BROADCAST_BYTES

SALT = "_salt"
FIELD_BYTES = 32


def broadcast_if_bounded(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, flat-schema DataFrame if its measured size is within the limit."""
    byte_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    size_bytes = (
        df.agg(F.sum(sum(byte_lengths, lit(FIELD_BYTES * len(df.columns))))).first()[0]
        or 0
    )
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``table``, salting the join keys with a hash of ``salt_by``. Scans ``df`` twice.

    Rows of ``table`` are replicated only for the salts that occur with their key, so rare keys cost nothing extra.
    """
    salted = with_salt(df, salt_by)
    replicated = salted.select(*keys, SALT).distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def with_group_min(df: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Add each group's minimum ``rank`` as ``leader`` and its row count as ``group_size``. Scans ``df`` twice.

    Groups are pre-aggregated by salt, so the window over a large group sees at most one row per salt.
    """
    salted = with_salt(df, rank)
    partial_aggs = salted.groupBy(*keys, SALT).agg(
        F.min(rank).alias("leader"), count("*").alias("group_size")
    )
    window = Window.partitionBy(*keys)
    totals = partial_aggs.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    joined = salted.join(
        totals.filter(col("group_size") > 1), [*keys, SALT], "left"
    ).drop(SALT)
    return joined.withColumns(
        {
            "leader": coalesce("leader", rank),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a deterministic ``SALT`` column: the hash of ``salt_by`` modulo the number of shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, pmod(xxhash64(salt_by), lit(num_partitions)))

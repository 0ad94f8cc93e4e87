"""Audits of the records that jobs silently skip, so that data loss can be detected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    substring_index,
    when,
    zeroifnull,
)

from earshot.functions.files import ATTACHMENTS
from earshot.functions.times import parse_iso, utc_date
from earshot.operators.cleaning import (
    RULES,
    CleaningRule,
    all_not_null,
    sentinel_to_null,
)
from earshot.operators.frames import union_all
from earshot.operators.responses import ENDPOINTS, parse_page_items
from earshot.schemas import PRODUCT_KEY


def profile_landing(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and string bytes in the landing tables, for reconciliation with collector output."""
    return union_all(_profile_table(df, name) for name, df in landing.items())


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    null_count = sum(col(name).isNull().cast("int") for name in df.columns)
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != "query_hash"
    ]
    return df.groupBy(lit(table).alias("table_name"), "query_hash").agg(
        count("*").alias("row_count"),
        F.sum(null_count).alias("null_values"),
        sum(zeroifnull(F.sum(octet_length(name))) for name in string_columns).alias(
            "string_bytes"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def audit_cleaning(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Count landed rows by cleaning outcome: dropped as incomplete, dropped as a duplicate, or kept as trusted."""
    return union_all(_audit_table(df, RULES[name]) for name, df in landing.items())


def _audit_table(df: DataFrame, rule: CleaningRule) -> DataFrame:
    is_complete = col("complete")
    records = (
        sentinel_to_null(df, rule.placeholders)
        .groupBy(*rule.keys, all_not_null(rule.required).alias("complete"))
        .agg(count("*").alias("captures"), F.max(parse_iso(rule.time)).alias("time"))
    )
    return records.groupBy(lit(rule.table).alias("table_name"), "query_hash").agg(
        F.sum("captures").alias("rows_in"),
        F.sum(when(is_complete, 0).otherwise(col("captures"))).alias("dropped_missing"),
        F.sum(when(is_complete, col("captures") - 1).otherwise(0)).alias(
            "dropped_repeats"
        ),
        count_if(is_complete).alias("rows_out"),
        count_if(is_complete & col("time").isNull()).alias("null_times"),
    )


def audit_responses(pages: DataFrame) -> DataFrame:
    """Count fetched pages, pages with an invalid or empty result list, and results per endpoint and day."""
    result_count = coalesce(
        *(
            when(col("endpoint") == name, array_size(parse_page_items(name)))
            for name in ENDPOINTS
        )
    )
    page_stats = pages.select(
        "endpoint",
        utc_date("fetched_at").alias("fetch_date"),
        result_count.alias("results"),
    )
    return page_stats.groupBy("endpoint", "fetch_date").agg(
        count("*").alias("pages"),
        count_if(col("results").isNull()).alias("unusable_pages"),
        count_if(col("results") == 0).alias("empty_pages"),
        zeroifnull(F.sum("results")).alias("results"),
    )


def find_untracked_rows(landing: Mapping[str, DataFrame], plan: DataFrame) -> DataFrame:
    """Count landed rows that match no product because their keyword is untracked or no tier allows their network."""
    landed = union_all(
        df.select(lit(name).alias("table_name"), "query_hash")
        for name, df in landing.items()
    )
    counts = landed.groupBy("table_name", "query_hash").agg(
        count("*").alias("row_count")
    )
    allowed_networks = plan.groupBy("query_hash").agg(
        collect_set("network").alias("networks")
    )
    reason = when(col("networks").isNull(), "keyword_not_tracked").when(
        ~array_contains("networks", substring_index("table_name", "_", 1)),
        "network_not_allowed",
    )
    return (
        counts.join(allowed_networks, "query_hash", "left")
        .select(*counts.columns, reason.alias("reason"))
        .dropna()
    )


def audit_attachments(posts: DataFrame, published: DataFrame) -> DataFrame:
    """Count referenced attachment paths and missing files per product and attachment type."""
    unpivoted = posts.unpivot(list(PRODUCT_KEY), list(ATTACHMENTS), "kind", "paths")
    attachments = unpivoted.select(*PRODUCT_KEY, "kind", explode("paths").alias("path"))
    joined = attachments.join(
        published.select("path", lit(True).alias("found")), "path", "left"
    )
    return joined.groupBy(*PRODUCT_KEY, "kind").agg(
        count("*").alias("attachments"),
        count_if(col("found").isNull()).alias("missing"),
    )

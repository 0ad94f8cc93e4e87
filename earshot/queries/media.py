"""Queries that process downloaded media through the zones of a temporary lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, when

from earshot.functions.times import timestamp_literal
from earshot.operators import media
from earshot.operators.audits import audit_attachments
from earshot.operators.cleaning import DETAIL_COLUMNS
from earshot.operators.unify import (
    normalize_youtube,
    build_product_posts,
    with_attachments,
)
from earshot.plans.media import (
    copy_folder,
    move_folder,
    publish_media,
    run_media_pipeline,
    store_downloads,
    list_stored_media,
)
from earshot.queries.inputs import QueryInputs
from earshot.sources import files
from earshot.sources.scratch import new_folder
from earshot.sources.storage import ManagedDirectory


def _store_in_buffer(lake: ManagedDirectory, data_dir: str) -> DataFrame:
    return store_downloads(
        QueryInputs(lake.spark, data_dir).read("media_blobs"), lake.path
    )


def _move_to_landing(lake: ManagedDirectory, data_dir: str) -> DataFrame:
    _store_in_buffer(lake, data_dir)
    return move_folder(lake.spark, f"{lake.path}/buffer", f"{lake.path}/landing", lake)


def _copy_to_trusted(lake: ManagedDirectory, data_dir: str) -> DataFrame:
    _move_to_landing(lake, data_dir)
    return copy_folder(lake.spark, f"{lake.path}/landing", f"{lake.path}/trusted")


def store_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each download to a file in its keyword's buffer folder."""
    return _store_in_buffer(new_folder(spark, "lake"), data_dir)


def move_media_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move buffered files to the landing zone and return each file's status."""
    zone_prefixes = {"source_path": "buffer/", "target_path": "landing/"}
    report = _move_to_landing(new_folder(spark, "lake"), data_dir)
    return report.withColumns(
        {
            column: concat(lit(prefix), column)
            for column, prefix in zone_prefixes.items()
        }
    )


def copy_media_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy landing files to the trusted zone and return the file checksums for both zones."""
    lake = new_folder(spark, "lake")
    _copy_to_trusted(lake, data_dir)
    stored_files = files.list_files(spark, lake.path, "landing/").union(
        files.list_files(spark, lake.path, "trusted/")
    )
    return files.checksum_files(
        stored_files.select("path", substring_index("path", "/", 1).alias("zone")),
        lake.path,
    )


def publish_product_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trusted media for each product's keywords to that product's folders."""
    lake = new_folder(spark, "lake")
    _copy_to_trusted(lake, data_dir)
    return publish_media(QueryInputs(spark, data_dir).catalog(), lake.path)


def incremental_media_run(
    spark: SparkSession,
    data_dir: str,
    first_until: date = date(2025, 3, 23),
    second_from: date = date(2025, 3, 22),
) -> DataFrame:
    """Run the media pipeline on two overlapping batches and mark each file new, changed or unchanged by the second."""
    inputs = QueryInputs(spark, data_dir)
    lake_path = new_folder(spark, "lake").path
    downloads = inputs.read("media_blobs")
    run_media_pipeline(
        downloads.filter(col("fetched_at") < timestamp_literal(first_until)),
        inputs.catalog(),
        lake_path,
    )
    previous_checksums = list_stored_media(spark, lake_path).select(
        "path", col("sha256").alias("before")
    )
    run_media_pipeline(
        downloads.filter(col("fetched_at") >= timestamp_literal(second_from)),
        inputs.catalog(),
        lake_path,
    )

    is_unchanged = col("before") == col("sha256")
    change_type = (
        when(is_unchanged, "unchanged")
        .when(~is_unchanged, "changed")
        .otherwise("new")
        .alias("change")
    )
    comparison_df = list_stored_media(spark, lake_path).join(
        previous_checksums, "path", "left"
    )
    return comparison_df.select(
        "path",
        substring_index("path", "/", 1).alias("zone"),
        *media.CONTENT_COLUMNS,
        change_type,
    )


def attachment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's attachment paths that have no matching published file."""
    inputs = QueryInputs(spark, data_dir)
    videos = build_product_posts(
        normalize_youtube(inputs.trusted("youtube_videos", DETAIL_COLUMNS)),
        inputs.plan(),
    )
    return audit_attachments(
        with_attachments(videos), publish_product_media(spark, data_dir)
    )


def lake_inventory(
    spark: SparkSession, data_dir: str, prefix: str = "buffer/", recursive: bool = True
) -> DataFrame:
    """List the stored files under a prefix, with their sizes, types and modification times."""
    lake = new_folder(spark, "lake")
    _store_in_buffer(lake, data_dir)
    return media.describe_files(files.list_files(spark, lake.path, prefix, recursive))


def folder_listing(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """List the subfolders and files directly under each buffer folder."""
    return media.list_folder_contents(
        media.get_buffered_sizes(QueryInputs(spark, data_dir).read("media_blobs")),
        prefix,
    )

"""Path planning for media files in the data lake. These operators do no file I/O; ``plans.media`` handles that."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from earshot.functions.files import base_name, extension, human_size, mime_type
from earshot.functions.templates import render_template
from earshot.functions.text import is_full_match
from earshot.operators.catalog import (
    TIERS,
    Tier,
    get_valid_keywords,
    build_tracking_plan,
)
from earshot.operators.joins import broadcast_if_small, flag_bloom_matches, lookup_join
from earshot.operators.ranking import keep_max_per_key, with_row_number
from earshot.operators.unify import product_folder
from earshot.schemas import PRODUCT_KEY

BUFFER_PATH = "buffer/youtube-{query_hash}/{kind}/{file_name}"

# Maps each download kind to the product folder it is published to.
KIND_FOLDERS = {"videos": "videos", "thumbnails": "images", "audios": "audios"}

SAFE_NAME_PATTERN = r"(?=.{1,200}\z)(?:[\w-]+/)*[\w-]+\.[\w-]+"

RECENCY_COLUMNS = ("fetched_at", "download_id")
CONTENT_COLUMNS = ("size_bytes", "sha256")


def filter_safe_downloads(downloads: DataFrame) -> DataFrame:
    """Keep downloads with path-safe names, including failed downloads, and add their buffer ``path``."""
    safe_downloads = downloads.filter(
        col("kind").isin(*KIND_FOLDERS)
        & is_full_match("query_hash", "[0-9a-f]{8}")
        & is_full_match("file_name", SAFE_NAME_PATTERN)
    )
    template_args = {name: col(name) for name in ("query_hash", "kind", "file_name")}
    return safe_downloads.withColumn(
        "path", render_template(BUFFER_PATH, **template_args)
    )


def filter_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Apply :func:`filter_safe_downloads` and drop failed downloads."""
    return filter_safe_downloads(downloads).filter(col("content").isNotNull())


def flag_path_conflicts(downloads: DataFrame) -> DataFrame:
    """Return successful downloads, flagging possible path conflicts as ``contested`` based on names alone."""
    duplicate_paths = (
        filter_safe_downloads(downloads)
        .groupBy("path")
        .count()
        .filter(col("count") > 1)
    )
    return flag_bloom_matches(
        filter_successful_downloads(downloads).select(
            "path", *RECENCY_COLUMNS, "content"
        ),
        duplicate_paths,
        "path",
        "contested",
    )


def upsert_files(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the file listing, keyed on ``path``."""
    return files.join(updates, "path", "left_anti").unionByName(updates)


def get_buffered_sizes(downloads: DataFrame) -> DataFrame:
    """Return the ``path`` and ``size_bytes`` of each file that buffering the downloads would produce."""
    with_size = filter_successful_downloads(downloads).withColumn(
        "size_bytes", length("content").cast("bigint")
    )
    return keep_max_per_key(with_size, ["path"], [*RECENCY_COLUMNS, "size_bytes"]).drop(
        *RECENCY_COLUMNS
    )


def plan_copies(files: DataFrame, keep_levels: int) -> DataFrame:
    """Build each file's target path from its first ``keep_levels`` folders and base name, and flag collisions."""
    parts = split("path", "/")
    folders = F.slice(parts, 1, least(size(parts) - 1, lit(keep_levels)))
    target_path = concat_ws("/", folders, base_name("path"))
    copies = files.withColumn("target_path", target_path).withColumnRenamed(
        "path", "source_path"
    )
    collisions = (
        copies.groupBy("target_path")
        .agg((count("*") > 1).alias("collides"))
        .filter("collides")
    )
    return lookup_join(copies, collisions, ["target_path"]).fillna({"collides": False})


def plan_publication(
    files: DataFrame, catalog: DataFrame, tiers: Mapping[str, Tier] = TIERS
) -> DataFrame:
    """Map trusted files to target paths in each product's folders.

    If several of a product's keywords produce the same target path, the last one in the catalog takes precedence.
    """
    path_pattern = r"\Atrusted/youtube-([^/]+)/([^/]+)/[^/]+\z"
    source_files = files.select(
        col("path").alias("source_path"),
        *CONTENT_COLUMNS,
        regexp_extract("path", path_pattern, 1).alias("query_hash"),
        regexp_extract("path", path_pattern, 2).alias("folder"),
    ).replace(KIND_FOLDERS, subset="folder")

    catalog_order = ("entry_no", "product_index", "keyword_index")
    youtube_plan = build_tracking_plan(catalog, tiers).filter(
        col("network") == "youtube"
    )
    tracked_keywords = get_valid_keywords(catalog).join(
        youtube_plan, [*PRODUCT_KEY, "keyword"], "left_semi"
    )
    product_queries = tracked_keywords.select(
        *PRODUCT_KEY, "query_hash", *catalog_order
    )
    target_path = concat_ws(
        "/", product_folder(), "folder", lit("youtube"), base_name("source_path")
    )
    candidates = source_files.join(
        broadcast_if_small(product_queries), "query_hash"
    ).withColumn("target_path", target_path)
    deduplicated = keep_max_per_key(
        candidates,
        ["target_path"],
        [*catalog_order, *PRODUCT_KEY, "query_hash", "source_path", *CONTENT_COLUMNS],
    )
    return deduplicated.drop(*catalog_order)


def describe_files(files: DataFrame) -> DataFrame:
    """Format a file listing for the lake browser, with base names, file types and human-readable sizes."""
    return files.select(
        "path",
        base_name("path").alias("base_name"),
        extension("path").alias("extension"),
        mime_type("path").alias("mime_type"),
        "size_bytes",
        human_size("size_bytes").alias("size_text"),
        "last_modified",
    )


def list_folder_contents(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """List the direct children of every folder, or only of ``prefix``, ranked by name with subfolders first."""
    if prefix is not None:
        files = files.filter(col("path").startswith(prefix))
    segments = files.select(
        "path", "size_bytes", posexplode(split("path", "/")).alias("level", "name")
    )
    parent_prefix = when(col("level") == 0, "").otherwise(
        expr("substring_index(path, '/', level) || '/'")
    )
    is_folder = concat(parent_prefix, "name") != col("path")
    children = segments.select(
        parent_prefix.alias("prefix"),
        "name",
        is_folder.alias("is_folder"),
        when(~is_folder, col("size_bytes")).alias("size_bytes"),
    )
    if prefix is not None:
        children = children.filter(col("prefix") == prefix)
    return with_row_number(children.distinct(), ["prefix"], [desc("is_folder"), "name"])

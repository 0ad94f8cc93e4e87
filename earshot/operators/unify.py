"""Unify the trusted tables of three networks into one snapshot of posts per product."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from earshot.functions.files import attachment_paths
from earshot.functions.templates import render_template
from earshot.operators.catalog import NETWORKS, validate_networks
from earshot.operators.frames import union_all
from earshot.operators.joins import broadcast_if_small
from earshot.operators.ranking import keep_max_per_key
from earshot.schemas import EXPLOITATION, PRODUCT_KEY, PRODUCT_POST_KEY, UNIFIED_POST

# Trusted source tables for snapshots. Comments are excluded because they are reactions to a post, not posts.
NETWORK_TABLES = {
    "bluesky": "bluesky_posts",
    "twitter": "twitter_posts",
    "youtube": "youtube_videos",
}
POST_TABLES = (*NETWORK_TABLES.values(), "bluesky_likes")

PRODUCT_FOLDER_TEMPLATE = "exploitation/{company_id}/{product_id}"

# Per-network mapping from unified column to trusted source column. Unmapped unified columns are null.
FIELD_MAPPINGS = {
    "bluesky": {
        "uri": "uri",
        "created_at": "created_at",
        "author_uri": "author_did",
        "text": "text",
        "likes": "recounted_likes",
        "reposts": "repost_count",
        "replies": "reply_count",
        "quotes": "quote_count",
    },
    "twitter": {
        "uri": "uri",
        "created_at": "created_at",
        "text": "text",
        "likes": "like_count",
        "reposts": "repost_count",
        "replies": "reply_count",
    },
    "youtube": {
        "uri": "video_id",
        "created_at": "published_at",
        "author_uri": "channel",
        "title": "title",
        "description": "description",
        "text": "captions",
        "views": "view_count",
        "likes": "like_count",
        "replies": "comment_count",
    },
}

# When several of a product's keywords match the same post, deduplication keeps the maximum row by these columns.
DEDUP_ORDER_COLUMNS = (
    *("created_at", "views", "likes", "reposts", "replies", "quotes"),
    *("author_uri", "title", "description", "text", "shares", "dislikes"),
)


def count_likes(likes: DataFrame) -> DataFrame:
    """Count trusted likes per keyword and post. Grouping by keyword avoids double-counting posts that match several."""
    return likes.groupBy("query_hash", col("post_uri").alias("uri")).agg(
        count("*").alias("recounted_likes")
    )


def join_like_counts(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Add ``recounted_likes``, null for posts with no collected likes. Pre-aggregating avoids skew from viral posts."""
    return posts.join(count_likes(likes), ["query_hash", "uri"], "left")


def align_to_unified(
    records: DataFrame, network: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map a network's records to the unified post schema, followed by ``extra_columns``."""
    validate_networks([network])
    source_exprs = {
        "query_hash": "query_hash",
        "source": f"'{network}'",
        **FIELD_MAPPINGS[network],
    }
    cast_exprs = (
        f"CAST({source_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in UNIFIED_POST.items()
    )
    return records.selectExpr(*cast_exprs, *extra_columns)


def normalize_bluesky(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Map Bluesky posts to the unified schema, with likes recounted from the like records."""
    return align_to_unified(join_like_counts(posts, likes), "bluesky")


def normalize_twitter(posts: DataFrame) -> DataFrame:
    return align_to_unified(posts, "twitter")


def normalize_youtube(videos: DataFrame) -> DataFrame:
    """Map videos to the unified schema, using their raw captions as the text."""
    return align_to_unified(videos, "youtube")


def normalize_posts(
    trusted: Mapping[str, DataFrame], networks: Sequence[str] = NETWORKS
) -> DataFrame:
    """Normalize and union the networks' posts, one row per keyword and post. ``trusted`` is keyed by table name."""
    validate_networks(networks)
    normalizers = {
        "bluesky": lambda: normalize_bluesky(
            trusted["bluesky_posts"], trusted["bluesky_likes"]
        ),
        "twitter": lambda: normalize_twitter(trusted["twitter_posts"]),
        "youtube": lambda: normalize_youtube(trusted["youtube_videos"]),
    }
    return union_all(normalizers[network]() for network in networks)


def route_to_products(posts: DataFrame, plan: DataFrame) -> DataFrame:
    """Join posts to the tracking plan on keyword and network, returning one row per match."""
    product_keywords = plan.select(
        *PRODUCT_KEY, "keyword", "query_hash", col("network").alias("source")
    )
    return posts.join(broadcast_if_small(product_keywords), ["query_hash", "source"])


def build_product_posts(posts: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each product's posts, deduplicated across its keywords."""
    return keep_max_per_key(
        route_to_products(posts, plan), PRODUCT_POST_KEY, DEDUP_ORDER_COLUMNS
    )


def product_folder(template: str = PRODUCT_FOLDER_TEMPLATE) -> Column:
    """Return the media folder path for each row's product."""
    return render_template(
        template, company_id=col("company_id"), product_id=col("product_id")
    )


def with_attachments(
    posts: DataFrame, folder_template: str = PRODUCT_FOLDER_TEMPLATE
) -> DataFrame:
    """Add the paths where a video's media files are published for its product. Other posts get null arrays."""
    paths = attachment_paths(product_folder(folder_template), "uri")
    return posts.withColumns(
        {name: when(col("source") == "youtube", path) for name, path in paths.items()}
    )


def with_extraction_id(posts: DataFrame, run_time: Column) -> DataFrame:
    """Convert product posts to the exploitation schema, adding attachments and ``run_time`` as ``extraction_id``."""
    return (
        with_attachments(posts)
        .withColumn("extraction_id", run_time)
        .select(*EXPLOITATION)
    )

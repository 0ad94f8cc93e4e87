"""Flatten archived API responses into records.

Each parser takes pages with an ``endpoint`` and a JSON ``body`` and filters to its own endpoint. Truncated, empty
and error responses yield no records and do not fail the job. Records are not cleaned or deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    substring_index,
    when,
    zeroifnull,
)

from earshot.functions.payloads import parse_json_object
from earshot.functions.text import is_full_match
from earshot.operators.cleaning import PLACEHOLDER
from earshot.operators.joins import lookup_join
from earshot.operators.ranking import keep_max_per_key, top_n_per_group

WATCH_URL = "https://www.youtube.com/watch?v="
VIDEO_STATS = ("view_count", "like_count", "comment_count", "duration", "definition")

# Source page columns retained on each record, and the sort order used to select the latest video statistics.
PAGE_ORDER_COLUMNS = ("fetched_at", "page_id")
RECENCY_COLUMNS = (*PAGE_ORDER_COLUMNS, "position")

_VIDEO_SCHEMA = """
    id: struct<videoId: string>,
    snippet: struct<title: string, description: string, channelTitle: string, publishedAt: string,
                    tags: array<string>, thumbnails: struct<high: struct<url: string>>>"""

# Maps each endpoint to its results array and item schema. Bluesky field names are camelCase in raw API responses
# and snake_case when returned by its client library.
ENDPOINTS = {
    "bluesky_search": (
        "posts",
        """uri: string, record: struct<text: string, created_at: string, createdAt: string>,
        author: struct<did: string, handle: string, display_name: string, displayName: string>,
        like_count: bigint, repost_count: bigint, reply_count: bigint, quote_count: bigint,
        likeCount: bigint, repostCount: bigint, replyCount: bigint, quoteCount: bigint""",
    ),
    "bluesky_likes": (
        "likes",
        """actor: struct<did: string, handle: string, display_name: string, displayName: string>,
        created_at: string, createdAt: string""",
    ),
    "twitter_search": (
        "data",
        """id: string, text: string, created_at: string,
        public_metrics: struct<retweet_count: bigint, reply_count: bigint, like_count: bigint>""",
    ),
    "youtube_search": ("items", _VIDEO_SCHEMA),
    "youtube_poll": ("items", _VIDEO_SCHEMA),
    "youtube_stats": (
        "items",
        """id: string, statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
        contentDetails: struct<duration: string, definition: string>""",
    ),
    "youtube_comments": (
        "items",
        """id: string, snippet: struct<totalReplyCount: bigint, topLevelComment: struct<snippet: struct<
            authorDisplayName: string, authorChannelId: struct<value: string>, textDisplay: string,
            likeCount: bigint, publishedAt: string>>>""",
    ),
}


def parse_page_items(endpoint: str) -> Column:
    """Parse the endpoint's results array from ``body``, returning null if the body is invalid."""
    array_field, item_schema = ENDPOINTS[endpoint]
    return parse_json_object("body", f"{array_field}: array<struct<{item_schema}>>")[
        array_field
    ]


def _explode_items(pages: DataFrame, endpoint: str) -> DataFrame:
    endpoint_pages = pages.filter(col("endpoint") == endpoint)
    return endpoint_pages.select(
        "*", posexplode(parse_page_items(endpoint)).alias("position", "item")
    )


def _coalesce_snake_and_camel_case(parent: str, name: str) -> Column:
    first, second = name.split("_")
    return coalesce(f"{parent}.{name}", f"{parent}.{first}{second.capitalize()}")


def flatten_bluesky_posts(pages: DataFrame) -> DataFrame:
    count_columns = ("like_count", "repost_count", "reply_count", "quote_count")
    return _explode_items(pages, "bluesky_search").select(
        "query_hash",
        "item.uri",
        "item.record.text",
        _coalesce_snake_and_camel_case("item.record", "created_at").alias("created_at"),
        col("item.author.did").alias("author_did"),
        col("item.author.handle").alias("author_handle"),
        _coalesce_snake_and_camel_case("item.author", "display_name").alias(
            "author_display_name"
        ),
        *(
            _coalesce_snake_and_camel_case("item", name).alias(name)
            for name in count_columns
        ),
        *PAGE_ORDER_COLUMNS,
    )


def flatten_bluesky_likes(pages: DataFrame) -> DataFrame:
    """Flatten Bluesky likes. Like records omit the post URI, so it comes from the request's ``parent_id``."""
    return _explode_items(pages, "bluesky_likes").select(
        "query_hash",
        col("parent_id").alias("post_uri"),
        col("item.actor.did").alias("actor_did"),
        col("item.actor.handle").alias("actor_handle"),
        _coalesce_snake_and_camel_case("item.actor", "display_name").alias(
            "actor_display_name"
        ),
        _coalesce_snake_and_camel_case("item", "created_at").alias("created_at"),
        *PAGE_ORDER_COLUMNS,
    )


def flatten_tweets(pages: DataFrame) -> DataFrame:
    return _explode_items(pages, "twitter_search").select(
        "query_hash",
        col("item.id").alias("uri"),
        "item.text",
        "item.created_at",
        "item.public_metrics.like_count",
        "item.public_metrics.reply_count",
        col("item.public_metrics.retweet_count").alias("repost_count"),
        *PAGE_ORDER_COLUMNS,
    )


def extract_video_fields(item: Column, watch_url: str = WATCH_URL) -> list[Column]:
    """Flatten a search or poll result into columns. Description, tags and thumbnail default to an empty string."""
    video_id = item["id"]["videoId"]
    snippet = item["snippet"]
    empty = lit("")
    return [
        video_id.alias("video_id"),
        snippet["title"].alias("title"),
        coalesce(snippet["description"], empty).alias("description"),
        concat(lit(watch_url), video_id).alias("url"),
        snippet["channelTitle"].alias("channel"),
        snippet["publishedAt"].alias("published_at"),
        concat_ws(",", snippet["tags"]).alias("tags"),
        coalesce(snippet["thumbnails"]["high"]["url"], empty).alias("thumbnail"),
    ]


def flatten_youtube_search(pages: DataFrame, watch_url: str = WATCH_URL) -> DataFrame:
    """Flatten YouTube search results, dropping those without a video ID (channels and playlists)."""
    videos = _explode_items(pages, "youtube_search").select(
        "query_hash", *extract_video_fields(col("item"), watch_url), *PAGE_ORDER_COLUMNS
    )
    return videos.filter(col("video_id").isNotNull())


def flatten_youtube_comments(pages: DataFrame) -> DataFrame:
    comment = col("item.snippet.topLevelComment.snippet")
    return _explode_items(pages, "youtube_comments").select(
        "query_hash",
        col("item.id").alias("thread_id"),
        col("parent_id").alias("video_id"),
        comment["authorDisplayName"].alias("channel_name"),
        coalesce(comment["authorChannelId"]["value"], lit(PLACEHOLDER)).alias(
            "channel_id"
        ),
        comment["textDisplay"].alias("comment_text"),
        coalesce(comment["likeCount"], lit(0)).alias("likes"),
        coalesce("item.snippet.totalReplyCount", lit(0)).alias("replies"),
        coalesce(comment["publishedAt"], lit(PLACEHOLDER)).alias("published_at"),
        *PAGE_ORDER_COLUMNS,
    )


def latest_video_stats(pages: DataFrame) -> DataFrame:
    """Return the latest statistics per video. YouTube's string counts become 0 if missing and null if malformed."""
    return latest_video_reports(pages).drop(*RECENCY_COLUMNS)


def latest_video_reports(pages: DataFrame) -> DataFrame:
    """Return the same rows as :func:`latest_video_stats`, including the ``RECENCY_COLUMNS``."""

    def parse_count(field: str) -> Column:
        raw_count = coalesce(f"item.statistics.{field}", lit("0"))
        return when(
            is_full_match(raw_count, "[0-9]{1,18}"), raw_count.try_cast("bigint")
        )

    stats = _explode_items(pages, "youtube_stats").select(
        col("item.id").alias("video_id"),
        *RECENCY_COLUMNS,
        parse_count("viewCount").alias("view_count"),
        parse_count("likeCount").alias("like_count"),
        parse_count("commentCount").alias("comment_count"),
        "item.contentDetails.*",
    )
    return keep_latest_video_stats(stats.dropna(subset="video_id"))


def keep_latest_video_stats(stats: DataFrame) -> DataFrame:
    return keep_max_per_key(stats, ["video_id"], [*RECENCY_COLUMNS, *VIDEO_STATS])


def pick_caption_track(tracks: DataFrame) -> DataFrame:
    """Select one English track per video, preferring the auto-generated one (``a.en``), then the first listed."""
    is_auto_generated = col("code") == "a.en"
    english_tracks = tracks.filter(is_auto_generated | col("code").startswith("en"))
    order_by = [is_auto_generated.desc(), "track_no", "code", desc_nulls_last("srt")]
    return top_n_per_group(english_tracks, ["video_id"], order_by, 1).drop("place")


def join_video_stats(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of :func:`latest_video_stats`, which are null for videos without statistics."""
    return lookup_join(videos, stats, ["video_id"])


def join_video_captions(videos: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``captions``, the text of each video's English track, or null."""
    captions = pick_caption_track(tracks).select(
        "video_id", col("srt").alias("captions")
    )
    return lookup_join(videos, captions, ["video_id"])


def found_post_keys(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(query_hash, post_uri)`` keys in the search results, for joining to likes."""
    return (
        flatten_bluesky_posts(pages)
        .select("query_hash", col("uri").alias("post_uri"))
        .distinct()
    )


def found_video_keys(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(query_hash, video_id)`` keys in the search results, for joining to comments."""
    return flatten_youtube_search(pages).select("query_hash", "video_id").distinct()


def filter_by_matched_parent(children: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Keep likes or comments whose parent matched the same keyword. Repeated matches do not duplicate rows."""
    return lookup_join(children, parent_keys, parent_keys.columns, "left_semi")


def ingest_counts(pages: DataFrame) -> DataFrame:
    """Count the records each searched network and keyword would produce (dry run). Likes are reported separately.

    Pages are scanned once: each post's search hits and its like and comment counts are aggregated by post ID.
    """
    endpoint = col("endpoint")
    search_ids = {
        "bluesky_search": parse_page_items("bluesky_search")["uri"],
        "twitter_search": parse_page_items("twitter_search")["id"],
        "youtube_search": array_compact(
            parse_page_items("youtube_search")["id"]["videoId"]
        ),
    }
    child_endpoints = {"likes": "bluesky_likes", "comments": "youtube_comments"}
    is_search = endpoint.isin(*search_ids)
    post_ids = coalesce(
        *(when(endpoint == name, ids) for name, ids in search_ids.items())
    )
    child_counts = (
        when(endpoint == name, array_size(parse_page_items(name))).alias(kind)
        for kind, name in child_endpoints.items()
    )
    post_references = pages.filter(
        endpoint.isin(*search_ids, *child_endpoints.values())
    ).select(
        substring_index(endpoint, "_", 1).alias("network"),
        "query_hash",
        is_search.alias("searched"),
        *child_counts,
        posexplode_outer(when(is_search, post_ids).otherwise(array("parent_id"))).alias(
            "position", "id"
        ),
    )
    counts_by_id = post_references.groupBy("network", "query_hash", "id").agg(
        F.max("searched").alias("searched"),
        count_if(col("searched") & isnotnull("position")).alias("posts"),
        *(F.sum(kind).alias(kind) for kind in child_endpoints),
    )
    has_matched_parent = isnotnull("id") & (col("posts") > 0)
    counts = counts_by_id.groupBy("network", "query_hash").agg(
        F.max("searched").alias("searched"),
        F.sum("posts").alias("posts"),
        *(
            zeroifnull(F.sum(when(has_matched_parent, col(kind)))).alias(kind)
            for kind in child_endpoints
        ),
    )
    return (
        counts.filter("searched")
        .drop("searched")
        .withColumn("produced", col("posts") + col("comments"))
    )

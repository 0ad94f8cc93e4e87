"""DuckDB SQL equivalents of the ingestion queries."""

from earshot.queries.catalog_sql import LISTED_KEYWORDS
from earshot.queries.common_sql import parse_json_object, to_utc


def items(endpoint: str, array_field: str) -> str:
    """Build a subquery that explodes an endpoint's pages into one row per ``item``, with its position as ``place``."""
    return f"""(
        SELECT *, unnest(found) AS item, generate_subscripts(found, 1) AS place
        FROM (SELECT * EXCLUDE (body), json_extract({parse_json_object("body")}, '$.{array_field}[*]') AS found
              FROM api_pages WHERE endpoint = '{endpoint}'))"""


def _parse_counter(name: str) -> str:
    value_expr = f"(item->>'$.statistics.{name}')"
    return f"CASE WHEN {value_expr} IS NULL THEN 0 WHEN regexp_full_match({value_expr}, '[0-9]{{1,18}}') THEN {value_expr}::BIGINT END"


VIDEO_FIELDS = """
    item->>'$.id.videoId' AS video_id, item->>'$.snippet.title' AS title,
    coalesce(item->>'$.snippet.description', '') AS description,
    'https://video.example/watch?v=' || (item->>'$.id.videoId') AS url,
    item->>'$.snippet.channelTitle' AS channel, item->>'$.snippet.publishedAt' AS published_at,
    coalesce(array_to_string(item->>'$.snippet.tags[*]', ','), '') AS tags,
    coalesce(item->>'$.snippet.thumbnails.high.url', '') AS thumbnail"""

INGEST_BLUESKY_POSTS = f"""
    SELECT query_hash, item->>'uri' AS uri, item->>'$.record.text' AS text,
           coalesce(item->>'$.record.created_at', item->>'$.record.createdAt') AS created_at,
           item->>'$.author.did' AS author_did, item->>'$.author.handle' AS author_handle,
           coalesce(item->>'$.author.display_name', item->>'$.author.displayName') AS author_display_name,
           coalesce(item->>'like_count', item->>'likeCount')::BIGINT AS like_count,
           coalesce(item->>'repost_count', item->>'repostCount')::BIGINT AS repost_count,
           coalesce(item->>'reply_count', item->>'replyCount')::BIGINT AS reply_count,
           coalesce(item->>'quote_count', item->>'quoteCount')::BIGINT AS quote_count
    FROM {items("bluesky_search", "posts")}"""

INGEST_BLUESKY_LIKES = f"""
    SELECT query_hash, parent_id AS post_uri, item->>'$.actor.did' AS actor_did,
           item->>'$.actor.handle' AS actor_handle,
           coalesce(item->>'$.actor.display_name', item->>'$.actor.displayName') AS actor_display_name,
           coalesce(item->>'created_at', item->>'createdAt') AS created_at
    FROM {items("bluesky_likes", "likes")} likes
    SEMI JOIN ({INGEST_BLUESKY_POSTS}) posts ON posts.query_hash = likes.query_hash AND posts.uri = parent_id"""

INGEST_TWITTER_POSTS = f"""
    SELECT query_hash, item->>'id' AS uri, item->>'text' AS text, item->>'created_at' AS created_at,
           (item->>'$.public_metrics.like_count')::BIGINT AS like_count,
           (item->>'$.public_metrics.reply_count')::BIGINT AS reply_count,
           (item->>'$.public_metrics.retweet_count')::BIGINT AS repost_count
    FROM {items("twitter_search", "data")}"""

LATEST_VIDEO_STATS = f"""
    SELECT id AS video_id, {_parse_counter("viewCount")} AS view_count, {_parse_counter("likeCount")} AS like_count,
           {_parse_counter("commentCount")} AS comment_count, item->>'$.contentDetails.duration' AS duration,
           item->>'$.contentDetails.definition' AS definition
    FROM (SELECT *, item->>'id' AS id FROM {items("youtube_stats", "items")}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1"""

PICK_CAPTION_TRACK = """
    SELECT * FROM caption_tracks WHERE code = 'a.en' OR starts_with(code, 'en')
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY code <> 'a.en', track_no, code, srt DESC NULLS LAST) = 1"""

INGEST_YOUTUBE_VIDEOS = f"""
    SELECT videos.*, stats.* EXCLUDE (video_id), srt AS captions
    FROM (SELECT query_hash, {VIDEO_FIELDS} FROM {items("youtube_search", "items")}) videos
    LEFT JOIN ({LATEST_VIDEO_STATS}) stats USING (video_id) LEFT JOIN ({PICK_CAPTION_TRACK}) USING (video_id)
    WHERE videos.video_id IS NOT NULL"""

INGEST_YOUTUBE_COMMENTS = f"""
    SELECT query_hash, item->>'id' AS thread_id, parent_id AS video_id, top->>'authorDisplayName' AS channel_name,
           coalesce(top->>'$.authorChannelId.value', 'Unknown') AS channel_id, top->>'textDisplay' AS comment_text,
           coalesce((top->>'likeCount')::BIGINT, 0) AS likes,
           coalesce((item->>'$.snippet.totalReplyCount')::BIGINT, 0) AS replies,
           coalesce(top->>'publishedAt', 'Unknown') AS published_at
    FROM (SELECT *, item->'$.snippet.topLevelComment.snippet' AS top FROM {items("youtube_comments", "items")}) threads
    SEMI JOIN {items("youtube_search", "items")} videos
        ON videos.query_hash = threads.query_hash AND (videos.item->>'$.id.videoId') = threads.parent_id"""

INGEST_COUNTS = f"""
    WITH records AS (
        SELECT 'bluesky' AS network, query_hash, 'post' AS kind FROM ({INGEST_BLUESKY_POSTS})
        UNION ALL SELECT 'bluesky', query_hash, 'like' FROM ({INGEST_BLUESKY_LIKES})
        UNION ALL SELECT 'twitter', query_hash, 'post' FROM ({INGEST_TWITTER_POSTS})
        UNION ALL SELECT 'youtube', query_hash, 'post' FROM ({INGEST_YOUTUBE_VIDEOS})
        UNION ALL SELECT 'youtube', query_hash, 'comment' FROM ({INGEST_YOUTUBE_COMMENTS}))
    SELECT network, query_hash, count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'like') AS likes,
           count(*) FILTER (kind = 'comment') AS comments, posts + comments AS produced
    FROM (SELECT DISTINCT split_part(endpoint, '_', 1) AS network, query_hash FROM api_pages
          WHERE endpoint IN ('bluesky_search', 'twitter_search', 'youtube_search'))
    LEFT JOIN records USING (network, query_hash) GROUP BY network, query_hash"""

SCHEDULED_INGESTION = f"""
    WITH posts AS MATERIALIZED (SELECT *, item->>'uri' AS id FROM {items("bluesky_search", "posts")}),
    videos AS MATERIALIZED (
        SELECT *, item->>'$.id.videoId' AS id FROM {items("youtube_search", "items")} WHERE id IS NOT NULL),
    records AS (
        SELECT 'bluesky_posts' AS table_name, query_hash, fetched_at FROM posts
        UNION ALL SELECT 'youtube_videos', query_hash, fetched_at FROM videos
        UNION ALL SELECT 'twitter_posts', query_hash, fetched_at FROM {items("twitter_search", "data")}
        UNION ALL SELECT 'bluesky_likes', query_hash, fetched_at FROM {items("bluesky_likes", "likes")}
                  SEMI JOIN (SELECT query_hash, id AS parent_id FROM posts) USING (query_hash, parent_id)
        UNION ALL SELECT 'youtube_comments', query_hash, fetched_at FROM {items("youtube_comments", "items")}
                  SEMI JOIN (SELECT query_hash, id AS parent_id FROM videos) USING (query_hash, parent_id)),
    taken AS (
        SELECT *, {to_utc("fetched_at")} AS time,
               CASE hours WHEN 1 THEN date_trunc('hour', time) WHEN 24 THEN time::DATE
                          ELSE time::DATE - dayofweek(time)::INT END AS window_start
        FROM records
        JOIN (SELECT DISTINCT company_id, product_id, query_hash, tracking_tier FROM ({LISTED_KEYWORDS}))
            USING (query_hash)
        JOIN (VALUES ('premium', '@hourly', 1), ('standard', '@daily', 24), ('basic', '@weekly', 168))
            tiers(tracking_tier, schedule, hours) USING (tracking_tier)
        WHERE tracking_tier = 'premium' OR table_name <> 'twitter_posts')
    SELECT company_id, product_id, schedule, window_start + to_hours(hours) AS run_time, table_name, window_start,
           count(*) AS records
    FROM taken GROUP BY ALL"""

RESPONSE_AUDIT = f"""
    SELECT endpoint, {to_utc("fetched_at")}::DATE AS fetch_date, count(*) AS pages, count(*) - count(n) AS unusable_pages,
           count(*) FILTER (n = 0) AS empty_pages, coalesce(sum(n), 0)::BIGINT AS results
    FROM (SELECT *, CASE endpoint WHEN 'bluesky_search' THEN 'posts' WHEN 'bluesky_likes' THEN 'likes'
                                  WHEN 'twitter_search' THEN 'data' ELSE 'items' END AS field,
                 json_extract({parse_json_object("body")}, field) AS found,
                 CASE WHEN json_type(found) = 'ARRAY' THEN json_array_length(found) END AS n
          FROM api_pages)
    GROUP BY ALL"""

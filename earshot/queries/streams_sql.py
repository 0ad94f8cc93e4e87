"""Expected results of the streaming queries after processing all available input, in DuckDB SQL."""

from earshot.queries.archive_sql import CATALOG_KEYWORD_SET
from earshot.queries.catalog_sql import LISTED_KEYWORDS, STREAM_ROUTES
from earshot.queries.common_sql import (
    desc_nulls_last,
    parse_iso_timestamp,
    parse_json_object,
    with_sentiment,
    score,
    to_utc,
)
from earshot.queries.ingestion_sql import (
    LATEST_VIDEO_STATS,
    PICK_CAPTION_TRACK,
    VIDEO_FIELDS,
    items,
)

_MESSAGES = f"""(
    SELECT * REPLACE ({to_utc("msg_time")} AS msg_time), {parse_json_object("msg_value")} AS event FROM topic_records)"""

_CREATIONS = f"""(
    SELECT *, event->>'$.commit.collection' AS collection FROM {_MESSAGES}
    WHERE topic = 'firehose' AND (event->>'kind') = 'commit' AND (event->>'$.commit.operation') = 'create')"""

_CAPTURED = f"""(
    FROM (SELECT *, event->>'$.commit.record.text' AS text FROM {_CREATIONS} WHERE collection = 'app.bsky.feed.post')
    JOIN {CATALOG_KEYWORD_SET} ON contains(lower(text), keyword))"""

STREAM_FIREHOSE_CAPTURE = f"""
    SELECT keyword, msg_partition, msg_offset, 'bluesky-' || query_hash AS out_topic, msg_value FROM {_CAPTURED}"""

STREAM_PARSE_TOPICS = f"""
    SELECT topic, msg_partition, msg_offset, topic || '-parsed' AS out_topic, event->>'did' AS uri,
           event->>'$.commit.record.createdAt' AS created_at, event->>'$.commit.record.text' AS text
    FROM {_MESSAGES} WHERE regexp_full_match(topic, 'bluesky-[0-9a-f]{{8}}')"""

_NEW_VIDEOS = f"""(
    WITH results AS (
        SELECT query_hash, fetched_at, page_id, item, item->>'$.id.videoId' AS id,
               (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS list_index
        FROM {items("youtube_poll", "items")} WHERE id IS NOT NULL),
    markers AS (
        SELECT page_id, lag(id) OVER (PARTITION BY query_hash ORDER BY fetched_at, page_id) AS marker
        FROM results WHERE list_index = 0)
    SELECT *, min(list_index) FILTER (id = marker) OVER (PARTITION BY page_id) AS seen_at
    FROM results JOIN markers USING (page_id) WHERE marker IS NOT NULL
    QUALIFY seen_at IS NULL OR list_index < seen_at)"""

STREAM_NEW_VIDEOS = f"SELECT query_hash, page_id, list_index, id AS video_id, seen_at IS NULL AS gap FROM {_NEW_VIDEOS}"

STREAM_VIDEO_CAPTURE = f"""
    SELECT videos.*, statistics, srt AS captions
    FROM (SELECT page_id, list_index, 'youtube-' || query_hash AS out_topic, {VIDEO_FIELDS} FROM {_NEW_VIDEOS}) videos
    LEFT JOIN (SELECT video_id, struct_pack(view_count, like_count, comment_count, duration, definition) AS statistics
               FROM ({LATEST_VIDEO_STATS})) USING (video_id)
    LEFT JOIN ({PICK_CAPTION_TRACK}) USING (video_id)"""

_PRODUCT_EVENTS = f"""
    SELECT company_id, product_id, topic, msg_partition, msg_offset, out_topic, handler, uri, text,
           epoch_us({parse_iso_timestamp("sent_time")}) / 1e6 AS created_at, msg_time
    FROM (SELECT *, handler = 'bluesky-posts' AS is_post, if(is_post, event->>'did', event->>'videoId') AS uri,
                 if(is_post, event->>'$.commit.record.text', event->>'captions') AS text,
                 if(is_post, event->>'$.commit.record.createdAt', event->>'publishedAt') AS sent_time
          FROM {_MESSAGES} JOIN ({STREAM_ROUTES}) ON topic = in_topic)
    WHERE uri <> '' AND created_at IS NOT NULL AND (text <> '' OR NOT is_post)"""

STREAM_NORMALIZE_PRODUCTS = f"SELECT * EXCLUDE (msg_time) FROM ({_PRODUCT_EVENTS})"

_TRUSTED_EVENTS = f"""
    SELECT *, event->>'text' AS text, event->>'$._meta.type' AS kind,
           coalesce(nullif(event->>'$._meta.product_id', ''), event->>'$._meta.query_hash') AS product
    FROM {_MESSAGES} WHERE topic LIKE 'trusted-%-%-%' AND product <> '' AND kind <> ''"""

STREAM_ROUTE_SENTIMENT = f"""
    SELECT topic, msg_partition, msg_offset, 'product-' || product || '-' || kind AS out_topic, label AS out_key,
           msg_value
    FROM ({with_sentiment(_TRUSTED_EVENTS)})"""

STREAM_LIVE_SENTIMENT = f"""
    SELECT company_id, product_id, query_hash, msg_partition, msg_offset,
           'product-' || product_id || '-posts' AS out_topic, label AS out_key, event->>'did' AS uri, text,
           epoch_us({parse_iso_timestamp("event->>'$.commit.record.createdAt'")}) / 1e6 AS created_at
    FROM ({with_sentiment(_CAPTURED)})
    JOIN (SELECT DISTINCT company_id, product_id, keyword FROM ({LISTED_KEYWORDS})) USING (keyword)
    WHERE uri <> '' AND created_at IS NOT NULL"""

STREAM_REJECTIONS = f"""
    SELECT topic, msg_partition, msg_offset, msg_time, handler,
           CASE WHEN event IS NULL THEN 'bad_json' ELSE fault END AS reason, 'dead-letters' AS out_topic, msg_value
    FROM (SELECT * EXCLUDE (is_post, sent_time),
                 CASE WHEN coalesce(if(is_post, event->>'did', event->>'videoId'), '') = '' THEN 'missing_id'
                      WHEN is_post AND coalesce(event->>'$.commit.record.text', '') = '' THEN 'missing_text'
                      WHEN coalesce(sent_time, '') = '' THEN 'missing_time'
                      WHEN {parse_iso_timestamp("sent_time")} IS NULL THEN 'unreadable_time' END AS fault
          FROM (SELECT *, handler = 'bluesky-posts' AS is_post,
                       if(is_post, event->>'$.commit.record.createdAt', event->>'publishedAt') AS sent_time
                FROM {_MESSAGES} JOIN (SELECT DISTINCT in_topic AS topic, handler FROM ({STREAM_ROUTES})) USING (topic))
          UNION ALL BY NAME
          SELECT *, 'sentiment-router' AS handler,
                 CASE WHEN concat(event->>'$._meta.product_id', event->>'$._meta.query_hash') = ''
                          THEN 'missing_product'
                      WHEN coalesce(event->>'$._meta.type', '') = '' THEN 'missing_type' END AS fault
          FROM {_MESSAGES} WHERE topic LIKE 'trusted-%-%-%')
    WHERE reason IS NOT NULL"""

STREAM_LAND_POSTS = f"""
    SELECT 'bluesky_posts' AS table_name, topic[9:] AS query_hash, msg_time AS fetched_at,
           'at://' || nullif(event->>'did', '') || '/' || nullif(event->>'$.commit.collection', '') || '/'
               || nullif(event->>'$.commit.rkey', '') AS uri,
           event->>'$.commit.record.text' AS text, event->>'$.commit.record.createdAt' AS created_at,
           event->>'did' AS author_did
    FROM {_MESSAGES} WHERE regexp_full_match(topic, 'bluesky-[0-9a-f]{{8}}') AND event IS NOT NULL
    UNION ALL BY NAME
    SELECT 'youtube_videos' AS table_name, topic[9:] AS query_hash, msg_time AS fetched_at,
           event->>'videoId' AS video_id, event->>'title' AS title, event->>'description' AS description,
           event->>'url' AS url, event->>'channel' AS channel, event->>'publishedAt' AS published_at,
           event->>'tags' AS tags, event->>'thumbnail' AS thumbnail,
           (event->>'$.statistics.viewCount')::BIGINT AS view_count,
           (event->>'$.statistics.likeCount')::BIGINT AS like_count,
           (event->>'$.statistics.commentCount')::BIGINT AS comment_count,
           event->>'$.statistics.duration' AS duration, event->>'$.statistics.definition' AS definition,
           event->>'captions' AS captions
    FROM {_MESSAGES} WHERE regexp_full_match(topic, 'youtube-[0-9a-f]{{8}}') AND event IS NOT NULL"""

STREAM_EVENT_COUNTER = "SELECT count(*) AS events FROM topic_records"

STREAM_RECENT_FEED = f"""
    SELECT row_number() OVER (ORDER BY {desc_nulls_last("msg_time topic msg_partition msg_offset")})::INT AS place,
           topic, msg_partition, msg_offset, msg_time, msg_value
    FROM {_MESSAGES} QUALIFY place <= 20"""

STREAM_LATEST_VIDEOS = f"""
    SELECT video_id, published_at, event->>'title' AS title, (event->>'$.statistics.viewCount')::BIGINT AS view_count,
           count(*) OVER (PARTITION BY video_id) AS messages
    FROM (SELECT *, event->>'videoId' AS video_id, {parse_iso_timestamp("event->>'publishedAt'")} AS published_at FROM {_MESSAGES})
    WHERE topic LIKE 'youtube-%' AND video_id <> '' AND published_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY {desc_nulls_last("published_at msg_time topic msg_partition msg_offset")}) = 1"""

STREAM_SENTIMENT_ALERTS = f"""
    WITH hours AS MATERIALIZED (
        SELECT company_id, product_id, date_trunc('hour', msg_time) AS hour_start, count(*) AS posts,
               sum({score("label")}) AS net
        FROM ({with_sentiment(_PRODUCT_EVENTS)}) WHERE label <> 'unknown' GROUP BY ALL)
    SELECT h.company_id, h.product_id, h.hour_start, h.posts, h.net / h.posts AS avg_score,
           p.net / p.posts AS previous_score,
           coalesce(h.posts >= 5 AND p.posts >= 5
                    AND 5 * abs(h.net * p.posts - p.net * h.posts) >= 2 * h.posts * p.posts, false) AS alert
    FROM hours h LEFT JOIN hours p
        ON p.company_id = h.company_id AND p.product_id = h.product_id
       AND p.hour_start = h.hour_start - INTERVAL 1 HOUR"""

STREAM_ENGAGEMENT_SPIKES = f"""
    WITH reactions AS (
        SELECT event->>'did' AS did, collection, event->>'$.commit.rkey' AS rkey,
               event->>'$.commit.record.subject.uri' AS post_uri, min(msg_time) AS first_seen
        FROM {_CREATIONS} WHERE collection IN ('app.bsky.feed.like', 'app.bsky.feed.repost') GROUP BY ALL),
    hours AS MATERIALIZED (
        SELECT post_uri, date_trunc('hour', first_seen) AS hour_start,
               count(*) FILTER (collection = 'app.bsky.feed.like') AS likes, count(*) - likes AS reposts
        FROM reactions WHERE did <> '' AND rkey <> '' AND post_uri <> '' GROUP BY 1, 2)
    SELECT h.*, coalesce(p.likes + p.reposts, 0) AS previous_total,
           h.likes + h.reposts >= greatest(10, 3 * previous_total) AS spike
    FROM hours h LEFT JOIN hours p ON p.post_uri = h.post_uri AND p.hour_start = h.hour_start - INTERVAL 1 HOUR"""

MESSAGE_AUDIT = f"""
    SELECT topic, if(is_post, 'bluesky-posts', 'youtube-videos') AS handler, count(*) AS messages,
           count(*) - count({parse_iso_timestamp("sent_time")}) FILTER (filled) AS rejected,
           (SELECT count(*) FROM ({STREAM_ROUTES}) WHERE in_topic = topic) AS products
    FROM (SELECT topic, topic LIKE 'bluesky-%' AS is_post,
                 if(is_post, event->>'$.commit.record.createdAt', event->>'publishedAt') AS sent_time,
                 if(is_post, (event->>'did') <> '' AND (event->>'$.commit.record.text') <> '',
                    (event->>'videoId') <> '') AS filled
          FROM {_MESSAGES} WHERE is_post OR topic LIKE 'youtube-%')
    GROUP BY topic, is_post"""

CUMULATIVE_EVENTS = f"""
    SELECT tick, events, (sum(events) OVER (ORDER BY tick))::BIGINT AS cumulative_events
    FROM (SELECT date_trunc('second', {to_utc("msg_time")}) AS tick, count(*) AS events FROM topic_records GROUP BY ALL)
    ORDER BY tick DESC LIMIT 2000"""

"""DuckDB SQL equivalents of the export queries."""

from earshot.queries.zones_sql import (
    CLEAN_TWITTER_POSTS,
    CLEAN_YOUTUBE_COMMENTS,
    CLEAN_YOUTUBE_VIDEOS,
)

_SAFE_ID_PREDICATE = "regexp_full_match(video_id, '[A-Za-z0-9_-]{1,64}')"

EXPORT_VIDEO_DOCUMENTS = f"""
    SELECT * EXCLUDE (query_hash, captions) FROM ({CLEAN_YOUTUBE_VIDEOS}) WHERE {_SAFE_ID_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY published_at DESC NULLS LAST, view_count DESC, query_hash) = 1"""

EXPORT_COMMENT_DOCUMENTS = f"""
    SELECT video_id, thread_id,
           row_number() OVER (PARTITION BY video_id ORDER BY published_at NULLS LAST, thread_id) AS place,
           channel_name, channel_id, comment_text, likes, replies, published_at
    FROM (FROM ({CLEAN_YOUTUBE_COMMENTS}) WHERE {_SAFE_ID_PREDICATE}
          QUALIFY row_number() OVER (PARTITION BY video_id, thread_id
                                     ORDER BY published_at DESC NULLS LAST, likes DESC, query_hash) = 1)"""

EXPORT_POSTS_CSV = CLEAN_TWITTER_POSTS

CONFORM_TO_CONTRACT = """
    SELECT text, NULL::VARCHAR AS predicted_label,
           CASE WHEN regexp_full_match(uri, '[+-]?[0-9]+') THEN try_cast(uri AS BIGINT) END AS uri,
           like_count::DOUBLE AS like_count, reply_count <> 0 AS reply_count, repost_count::VARCHAR AS repost_count,
           NULL::BIGINT AS views
    FROM twitter_posts"""

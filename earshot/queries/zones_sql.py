"""Expected results of the zone queries, in DuckDB SQL.

Every step carries a ``run`` column, so history is fully recomputed: each run cleans all rows available at its run time.
"""

from collections.abc import Callable

from earshot.queries import ingestion_sql
from earshot.queries.catalog_sql import TRACKING_PLAN
from earshot.queries.common_sql import (
    desc_nulls_last,
    parse_iso_timestamp,
    sentiments,
    to_utc,
)

TABLES = (
    "bluesky_posts",
    "bluesky_likes",
    "twitter_posts",
    "youtube_videos",
    "youtube_comments",
)

# Maps a landing table name to a subquery of the rows visible to each run, with a ``run`` column added.
LandingSqlBuilder = Callable[[str], str]


def last_run(table: str) -> str:
    return f"(SELECT *, TIMESTAMP '2025-03-24' AS run FROM {table})"


def earlier_run(table: str) -> str:
    return f"(SELECT *, TIMESTAMP '2025-03-14' AS run FROM {table} WHERE {to_utc('fetched_at')} < run)"


def _post_ingestion_sql(table: str) -> str:
    return last_run(
        f"(FROM {table} UNION ALL BY NAME ({getattr(ingestion_sql, f'INGEST_{table.upper()}')}))"
    )


def _daily_runs_sql(table: str) -> str:
    runs = " UNION ".join(
        f"SELECT ({to_utc('fetched_at')}::DATE + 1)::TIMESTAMP AS run FROM {t}"
        for t in TABLES[:4]
    )
    return f"(SELECT * FROM {table} JOIN ({runs}) ON {to_utc('fetched_at')} < run)"


def _coalesce_to_zero(columns: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns.split())


# Per table: trusted columns, validity predicate, deduplication key and the sort columns used to rank duplicates.
_CLEANING_RULES = {
    "bluesky_posts": (
        f"""uri, text, {parse_iso_timestamp("created_at")} AS created_at, author_did, author_handle, author_display_name,
            {_coalesce_to_zero("like_count repost_count reply_count quote_count")}""",
        "uri || text || created_at IS NOT NULL",
        "uri",
        "created_at like_count repost_count reply_count quote_count text author_did author_handle author_display_name",
    ),
    "bluesky_likes": (
        f"post_uri, actor_did, actor_handle, actor_display_name, {parse_iso_timestamp('created_at')} AS created_at",
        "post_uri || actor_did || created_at IS NOT NULL",
        "post_uri, actor_did",
        "created_at actor_handle actor_display_name",
    ),
    "twitter_posts": (
        f"uri, text, {parse_iso_timestamp('created_at')} AS created_at, {_coalesce_to_zero('like_count reply_count repost_count')}",
        "uri || text || created_at IS NOT NULL",
        "uri",
        "created_at like_count reply_count repost_count text",
    ),
    "youtube_videos": (
        f"""video_id, title, description, url, channel, {parse_iso_timestamp("published_at")} AS published_at, tags, thumbnail,
            {_coalesce_to_zero("view_count like_count comment_count")}, duration, definition, captions""",
        "video_id || published_at IS NOT NULL",
        "video_id",
        """published_at view_count like_count comment_count title description url channel tags thumbnail duration
           definition captions""",
    ),
    "youtube_comments": (
        f"""thread_id, video_id, channel_name, nullif(channel_id, 'Unknown') AS channel_id, comment_text,
            {_coalesce_to_zero("likes replies")}, {parse_iso_timestamp("published_at")} AS published_at""",
        "thread_id || video_id || comment_text || nullif(published_at, 'Unknown') IS NOT NULL",
        "thread_id",
        "published_at likes replies video_id channel_name channel_id comment_text",
    ),
}


def _trusted_sql(table: str, landing_sql: LandingSqlBuilder) -> str:
    columns, predicate, dedup_key, order_by = _CLEANING_RULES[table]
    return f"""(
        SELECT * FROM (SELECT run, query_hash, {columns} FROM (FROM {landing_sql(table)} WHERE {predicate}))
        QUALIFY row_number() OVER (PARTITION BY run, query_hash, {dedup_key} ORDER BY {desc_nulls_last(order_by)}) = 1)"""


def _normalized_sql(landing_sql: LandingSqlBuilder) -> str:
    return f"""(
        SELECT run, query_hash, source, uri, created_at, author_uri, title, description, text, views,
               NULL::BIGINT AS shares, likes, NULL::BIGINT AS dislikes, reposts, replies, quotes
        FROM (
            SELECT run, query_hash, 'bluesky' AS source, uri, created_at, author_did AS author_uri, text, likes,
                   repost_count AS reposts, reply_count AS replies, quote_count AS quotes
            FROM {_trusted_sql("bluesky_posts", landing_sql)} LEFT JOIN (
                SELECT run, query_hash, post_uri AS uri, count(*) AS likes
                FROM {_trusted_sql("bluesky_likes", landing_sql)} GROUP BY ALL) USING (run, query_hash, uri)
            UNION ALL BY NAME
            SELECT run, query_hash, 'twitter' AS source, uri, created_at, text, like_count AS likes,
                   repost_count AS reposts, reply_count AS replies
            FROM {_trusted_sql("twitter_posts", landing_sql)}
            UNION ALL BY NAME
            SELECT run, query_hash, 'youtube' AS source, video_id AS uri, published_at AS created_at,
                   channel AS author_uri, title, description, captions AS text, view_count AS views,
                   like_count AS likes, comment_count AS replies
            FROM {_trusted_sql("youtube_videos", landing_sql)}))"""


def snapshots_sql(landing_sql: LandingSqlBuilder) -> str:
    attachments = ", ".join(
        f"""CASE WHEN source = 'youtube' THEN [concat_ws('/', 'exploitation', company_id, product_id, '{media_type}s',
                                                         'youtube', uri || '.{extension}')] END AS {media_type}_attachments"""
        for media_type, extension in (
            ("video", "mp4"),
            ("image", "jpg"),
            ("audio", "mp3"),
        )
    )
    order_by = desc_nulls_last(
        "created_at views likes reposts replies quotes author_uri title description text"
    )
    return f"""
    SELECT company_id, product_id, run AS extraction_id, source, uri, created_at, author_uri, title, description, text,
           {attachments}, views, shares, likes, dislikes, reposts, replies, quotes
    FROM {_normalized_sql(landing_sql)} posts JOIN ({TRACKING_PLAN}) p ON p.query_hash = posts.query_hash AND network = source
    QUALIFY row_number() OVER (PARTITION BY run, company_id, product_id, source, uri ORDER BY {order_by}) = 1"""


def _warehouse_sql(landing_sql: LandingSqlBuilder) -> str:
    coalesced_cols = ", ".join(
        f"coalesce({c}, 'unknown') AS {c}"
        for c in ("author_uri", "title", "description", "text")
    )
    return f"""
    WITH posts AS MATERIALIZED ({snapshots_sql(landing_sql)}),
         scored AS MATERIALIZED ({sentiments("SELECT unnest([title, text, description]) FROM posts")})
    SELECT posts.* REPLACE ({coalesced_cols}), coalesce(x.label, 'unknown') AS text_sentiment,
           coalesce(t.label, 'unknown') AS title_sentiment, coalesce(d.label, 'unknown') AS description_sentiment,
           coalesce(t.label, x.label, d.label, 'unknown') AS sentiment, extraction_id AS transaction_timestamp
    FROM posts LEFT JOIN scored x ON x.scored_text = posts.text LEFT JOIN scored t ON t.scored_text = posts.title
               LEFT JOIN scored d ON d.scored_text = posts.description"""


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, query_hash, count(*) AS row_count,
           sum(len(list_filter(fields, lambda field: field IS NULL OR json_type(field) = 'NULL')))::BIGINT
               AS null_values,
           sum(list_sum([strlen(field->>'$') FOR field IN fields IF json_type(field) = 'VARCHAR'])
               - strlen(query_hash))::BIGINT AS string_bytes,
           make_timestamp(max(fetched_at)) AS last_fetched_at
    FROM (SELECT query_hash, fetched_at, json_extract(to_json(landed), '$.*') AS fields
          FROM (SELECT * REPLACE (epoch_us(fetched_at) AS fetched_at) FROM {table}) landed)
    GROUP BY query_hash"""


def _audit_sql(table: str) -> str:
    _, predicate, _, order_by = _CLEANING_RULES[table]
    return f"""
    SELECT '{table}' AS table_name, query_hash, rows_in, dropped_missing,
           rows_in - dropped_missing - coalesce(kept, 0) AS dropped_repeats, coalesce(kept, 0) AS rows_out,
           coalesce(undated, 0) AS null_times
    FROM (SELECT query_hash, count(*) AS rows_in, count(*) FILTER (NOT ({predicate})) AS dropped_missing
          FROM {table} GROUP BY ALL)
    LEFT JOIN (SELECT query_hash, count(*) AS kept, count(*) - count({order_by.split()[0]}) AS undated
               FROM {_trusted_sql(table, last_run)} GROUP BY ALL) USING (query_hash)"""


LANDING_LOAD = " UNION ALL ".join(map(_profile_sql, TABLES))
LANDING_LOAD_RESTART = (
    f"SELECT * REPLACE ({to_utc('fetched_at')} AS fetched_at) FROM bluesky_posts"
)
# Only valid for tables smaller than half the target file size.
COMPACT_LANDING = f"SELECT * REPLACE ({to_utc('fetched_at')} AS fetched_at), 1::BIGINT AS small_files FROM bluesky_likes"

CLEAN_BLUESKY_POSTS = (
    f"SELECT * EXCLUDE (run) FROM {_trusted_sql('bluesky_posts', last_run)}"
)
CLEAN_BLUESKY_LIKES = (
    f"SELECT * EXCLUDE (run) FROM {_trusted_sql('bluesky_likes', last_run)}"
)
CLEAN_TWITTER_POSTS = (
    f"SELECT * EXCLUDE (run) FROM {_trusted_sql('twitter_posts', last_run)}"
)
CLEAN_YOUTUBE_VIDEOS = (
    f"SELECT * EXCLUDE (run) FROM {_trusted_sql('youtube_videos', last_run)}"
)
CLEAN_YOUTUBE_COMMENTS = (
    f"SELECT * EXCLUDE (run) FROM {_trusted_sql('youtube_comments', last_run)}"
)
CLEANING_AUDIT = " UNION ALL ".join(map(_audit_sql, TABLES))

TRUSTED_INCREMENTAL_UPSERT = f"""
    SELECT merged.*, CASE WHEN earlier.uri IS NULL THEN 'inserted'
                          WHEN merged IS NOT DISTINCT FROM earlier THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM ({CLEAN_BLUESKY_POSTS}) merged
    LEFT JOIN (SELECT * EXCLUDE (run) FROM {_trusted_sql("bluesky_posts", earlier_run)}) earlier USING (query_hash, uri)"""

UNTRACKED_DATA = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, query_hash, count(*) AS row_count,
               if(query_hash IN (SELECT query_hash FROM ({TRACKING_PLAN})), 'network_not_allowed',
                  'keyword_not_tracked') AS reason
        FROM {table} ANTI JOIN (FROM ({TRACKING_PLAN}) WHERE starts_with('{table}', network)) USING (query_hash)
        GROUP BY query_hash""" for table in TABLES
)

NORMALIZE_POSTS = f"SELECT * EXCLUDE (run) FROM {_normalized_sql(last_run)}"
UNIFY_PRODUCT_POSTS = snapshots_sql(last_run)
LOAD_SENTIMENT_WAREHOUSE = _warehouse_sql(last_run)
WAREHOUSE_HISTORY = _warehouse_sql(_daily_runs_sql)

BATCH_RUN_ALL_PRODUCTS = f"""
    SELECT company_id, product_id, source, uri, created_at, author_uri, title, views, likes, reposts, replies, quotes,
           sentiment, transaction_timestamp
    FROM ({_warehouse_sql(_post_ingestion_sql)})"""

WAREHOUSE_BACKFILL = f"""
    SELECT company_id, product_id, transaction_timestamp, source, uri, views, likes, replies, sentiment
    FROM ({WAREHOUSE_HISTORY})"""

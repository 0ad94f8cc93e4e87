"""DuckDB reference SQL for the archive queries."""

from earshot.queries.catalog_sql import LISTED_KEYWORDS
from earshot.queries.common_sql import with_sentiment, to_utc

_POSTS = f"(SELECT * REPLACE ({to_utc('created_at')} AS created_at) FROM post_archive)"

CATALOG_KEYWORD_SET = f"(SELECT DISTINCT keyword, query_hash FROM ({LISTED_KEYWORDS}))"
_KEYWORD_MATCHES = (
    f"{_POSTS} JOIN {CATALOG_KEYWORD_SET} ON contains(lower(text), keyword)"
)

SENTIMENT_SCORES = f"SELECT uri, compound, label FROM ({with_sentiment('SELECT uri, text FROM post_archive')})"

MATCH_KEYWORDS = f"SELECT uri, keyword, query_hash FROM {_KEYWORD_MATCHES}"

SEARCH_POSTS = " UNION ALL ".join(
    f"SELECT {search_no} AS search_no, uri, created_at, author, text FROM {_POSTS} WHERE {condition}"
    for search_no, condition in {
        1: "contains(lower(text), 'zelphi') AND created_at >= '2025-03-10' AND created_at < '2025-03-17'",
        2: "contains(lower(text), 'crèmovax') AND created_at >= '2025-03-13'",
        3: "contains(lower(text), 'zorvik+ (mini)') AND created_at < '2025-03-20'",
        4: "contains(lower(text), 'velk')",
    }.items()
)

FILTER_POST_FACETS = " UNION ALL ".join(
    f"SELECT {filter_no} AS filter_no, uri, author, created_at FROM {_POSTS} WHERE {condition}"
    for filter_no, condition in {
        1: "author = 'newsbot.social.example'",
        2: "list_contains(langs, 'en') AND list_contains(mentions, 'helpdesk.social.example')",
        3: "list_contains(tags, 'review') AND list_contains(tags, 'unboxing')",
        4: "list_contains([lower(regexp_extract(link, '://([^/:?#]*)', 1)) FOR link IN links], 'shop.example')",
        5: "list_contains(links, 'https://news.example/launch') AND list_contains(langs, 'en')",
    }.items()
)

LOOKBACK_POSTS = f"""
    SELECT schedule, uri, created_at, strftime(since, '%Y-%m-%dT%H:%M:%S.%fZ') AS since_text,
           strftime(as_of, '%Y-%m-%dT%H:%M:%S.%fZ') AS until_text
    FROM {_POSTS} JOIN (
        SELECT schedule, TIMESTAMP '2025-03-23 22:00:00' AS as_of, as_of - to_hours(span) AS since
        FROM (VALUES ('@hourly', 1), ('@daily', 24), ('@weekly', 168), ('@monthly', 720)) schedules(schedule, span)
    ) ON created_at >= since AND created_at < as_of"""

SEARCH_LATEST_PAGE = f"""
    SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY created_at DESC, uri)::INT AS place, uri,
           created_at, likes, count(*) OVER (PARTITION BY keyword) > 100 AS has_more
    FROM {_KEYWORD_MATCHES} WHERE created_at < '2025-03-17' OR (created_at = '2025-03-17' AND uri > 'post:m')
    QUALIFY place <= 100"""

SEARCH_TOP_POSTS = f"""
    SELECT keyword, row_number() OVER (PARTITION BY keyword
                                       ORDER BY likes DESC NULLS LAST, created_at DESC NULLS LAST, uri)::INT AS place,
           uri, created_at, likes
    FROM {_KEYWORD_MATCHES} QUALIFY place <= 100"""

# The cursor format is unspecified, so this only reports whether each page has a cursor.
SEARCH_REQUEST_PAGES = " UNION ALL ".join(
    f"""SELECT {request_no} AS request_no, before // {limit} + 1 AS page_no, (before % {limit} + 1)::INT AS place,
               uri, created_at, author, likes, text, page_no * {limit} < total AS has_cursor
        FROM (SELECT *, count(*) OVER () AS total,
                     row_number() OVER (ORDER BY {sort_prefix} created_at DESC NULLS LAST, uri) - 1 AS before
              FROM {_POSTS} WHERE contains(lower(text), '{term}') AND {condition})"""
    for request_no, term, condition, sort_prefix, limit in [
        (
            1,
            "zelphi",
            "'en' IN langs AND created_at >= '2025-03-05' AND created_at < '2025-03-20'",
            "likes DESC,",
            100,
        ),
        (2, "velk", "'review' IN tags", "", 5),
        (4, "battery", "true", "", 25),
    ]
)

CONVERSATION_REPLIES = f"""
    SELECT root.uri AS root_uri, reply.uri, reply.author, reply.created_at,
           row_number() OVER (PARTITION BY root.uri ORDER BY reply.created_at DESC NULLS LAST, reply.uri) AS place
    FROM post_archive root
    JOIN {_POSTS} reply ON reply.conversation_id = root.uri AND reply.reply_to_author = root.author
    WHERE root.conversation_id = root.uri AND reply.uri <> root.uri"""

POST_THREAD = """
    WITH RECURSIVE
    anchors AS (SELECT uri AS anchor_uri, uri, 0 AS level, parent_uri, author FROM post_archive WHERE likes >= 100),
    below AS (
        FROM anchors UNION ALL
        SELECT anchor_uri, p.uri, level + 1, p.parent_uri, p.author
        FROM below JOIN post_archive p ON p.parent_uri = below.uri WHERE level < 6),
    above AS (
        FROM anchors UNION ALL
        SELECT anchor_uri, p.uri, level - 1, p.parent_uri, p.author
        FROM above JOIN post_archive p ON p.uri = above.parent_uri WHERE level > -10)
    SELECT * FROM (FROM below UNION ALL FROM above)
    QUALIFY row_number() OVER (PARTITION BY anchor_uri, uri ORDER BY abs(level), level) = 1"""

THREAD_ROOTS = """
    WITH RECURSIVE trees AS (
        SELECT uri, uri AS root_uri, 0::BIGINT AS depth, if(parent_uri IS NULL, 'complete', 'orphan') AS status
        FROM post_archive p WHERE NOT EXISTS (FROM post_archive parent WHERE parent.uri = p.parent_uri)
        UNION ALL
        SELECT p.uri, root_uri, depth + 1, status FROM trees JOIN post_archive p ON p.parent_uri = trees.uri)
    SELECT uri, root_uri, depth, thread_size, coalesce(status, 'loop') AS status
    FROM post_archive
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_uri) AS thread_size FROM trees) USING (uri)"""

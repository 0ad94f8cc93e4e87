"""Expected results of the exact (non-approximate) report queries, in DuckDB SQL."""

from earshot.queries import zones_sql as zones
from earshot.queries.catalog_sql import TRACKING_PLAN
from earshot.queries.common_sql import blank, with_sentiment, score, to_utc

PRODUCT_DAILY_SENTIMENT = f"""
    SELECT company_id, product_id, created_at::DATE AS post_date, count(*) AS posts,
           count({score("sentiment")}) AS scored_posts, avg({score("sentiment")}) AS avg_score
    FROM ({zones.LOAD_SENTIMENT_WAREHOUSE}) WHERE created_at IS NOT NULL GROUP BY ALL"""

WEEKLY_PRODUCT_REPORT = f"""
    WITH weeks AS MATERIALIZED (
        SELECT company_id, product_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS posts,
               count(*) FILTER (sentiment = 'positive') AS positive_posts,
               count(*) FILTER (sentiment = 'negative') AS negative_posts, coalesce(sum(likes), 0)::BIGINT AS likes,
               (positive_posts - negative_posts) / nullif(count(*) FILTER (sentiment <> 'unknown'), 0) AS avg_score
        FROM ({zones.LOAD_SENTIMENT_WAREHOUSE}) WHERE created_at IS NOT NULL GROUP BY 1, 2, 3)
    SELECT w.*, p.avg_score AS previous_score, w.posts - coalesce(p.posts, 0) AS posts_change,
           w.posts / sum(w.posts) OVER (PARTITION BY w.company_id, w.week_start) AS company_share
    FROM weeks w LEFT JOIN weeks p
        ON p.company_id = w.company_id AND p.product_id = w.product_id AND p.week_start = w.week_start - 7"""

LIKE_COUNT_RECONCILIATION = f"""
    SELECT query_hash, uri, like_count AS reported, coalesce(likes, 0) AS recounted, recounted - reported AS difference,
           CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'more' WHEN -1 THEN 'fewer' ELSE 'no_post' END
               AS status
    FROM ({zones.CLEAN_BLUESKY_POSTS})
    FULL JOIN (SELECT query_hash, post_uri AS uri, count(*) AS likes FROM ({zones.CLEAN_BLUESKY_LIKES}) GROUP BY ALL)
        USING (query_hash, uri)"""

SNAPSHOT_CHANGES = f"""
    SELECT company_id, product_id, source, uri, if(o.extraction_id IS NULL, 'new', 'changed') AS change,
           coalesce(n.views, 0) - coalesce(o.views, 0) AS views_delta,
           coalesce(n.likes, 0) - coalesce(o.likes, 0) AS likes_delta,
           coalesce(n.replies, 0) - coalesce(o.replies, 0) AS replies_delta
    FROM ({zones.UNIFY_PRODUCT_POSTS}) n
    LEFT JOIN ({zones.snapshots_sql(zones.earlier_run)}) o USING (company_id, product_id, source, uri)
    WHERE o.extraction_id IS NULL OR n.views IS DISTINCT FROM o.views OR n.likes IS DISTINCT FROM o.likes
       OR n.replies IS DISTINCT FROM o.replies"""

COMMENT_SENTIMENT_BY_VIDEO = f"""
    SELECT query_hash, video_id, v.label AS title_sentiment, count(c.label) AS comments,
           count(*) FILTER (c.label = 'positive') AS positive_comments,
           count(*) FILTER (c.label = 'neutral') AS neutral_comments,
           count(*) FILTER (c.label = 'negative') AS negative_comments, avg({score("c.label")}) AS avg_score
    FROM ({with_sentiment(zones.CLEAN_YOUTUBE_VIDEOS, "title")}) v
    LEFT JOIN ({with_sentiment(zones.CLEAN_YOUTUBE_COMMENTS, "comment_text")}) c USING (query_hash, video_id)
    GROUP BY 1, 2, 3"""

KEYWORD_YIELD = f"""
    WITH plan AS ({TRACKING_PLAN}),
    caught AS MATERIALIZED (
        SELECT DISTINCT company_id, product_id, keyword, source, uri
        FROM plan JOIN ({zones.NORMALIZE_POSTS}) n ON n.query_hash = plan.query_hash AND source = network)
    SELECT company_id, product_id, keyword, count(uri) AS posts, count(*) FILTER (NOT shared) AS exclusive_posts
    FROM (SELECT DISTINCT company_id, product_id, keyword FROM plan) LEFT JOIN (
        SELECT *, EXISTS (
            FROM caught o WHERE o.company_id = c.company_id AND o.product_id = c.product_id
                            AND o.source = c.source AND o.uri = c.uri AND o.keyword <> c.keyword) AS shared
        FROM caught c) USING (company_id, product_id, keyword)
    GROUP BY ALL"""

TOP_PRODUCT_AUTHORS = f"""
    SELECT company_id, product_id, source,
           row_number() OVER (PARTITION BY company_id, product_id, source
                              ORDER BY likes DESC, posts DESC, author_uri)::INT AS place,
           author_uri, posts, likes, replies
    FROM (SELECT company_id, product_id, source, author_uri, count(*) AS posts,
                 coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(replies), 0)::BIGINT AS replies
          FROM ({zones.UNIFY_PRODUCT_POSTS}) WHERE author_uri IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

TRENDING_TAGS = f"""
    WITH daily AS (
        SELECT post_date, lower(tag) AS tag, count(DISTINCT uri) AS posts
        FROM (SELECT uri, {to_utc("created_at")}::DATE AS post_date, unnest(tags) AS tag FROM post_archive)
        WHERE post_date IS NOT NULL AND tag <> '' GROUP BY 1, 2)
    SELECT d.post_date,
           row_number() OVER (PARTITION BY d.post_date
                              ORDER BY d.posts - coalesce(p.posts, 0) DESC, d.posts DESC, d.tag)::INT AS place,
           d.tag, d.posts, coalesce(p.posts, 0) AS previous_posts
    FROM daily d LEFT JOIN daily p ON p.tag = d.tag AND p.post_date = d.post_date - 1
    WHERE d.posts > previous_posts QUALIFY place <= 10"""

_PAGERANK_STEPS = ", ".join(f"""ranks_{step + 1} AS MATERIALIZED (
        SELECT account, likers, liked, 0.15 / n + 0.85 * (coalesce(s, 0) + d / n) AS influence
        FROM (SELECT *, count(*) OVER () AS n, coalesce(sum(influence) FILTER (liked = 0) OVER (), 0) AS d
              FROM ranks_{step})
        LEFT JOIN (SELECT b AS account, sum(influence / liked) AS s FROM links JOIN ranks_{step} r ON a = r.account
                   GROUP BY b) USING (account))""" for step in range(10))

AUTHOR_INFLUENCE = f"""
    WITH links AS MATERIALIZED (
        SELECT DISTINCT actor_did AS a, author_did AS b FROM bluesky_likes JOIN bluesky_posts ON post_uri = uri
        WHERE actor_did <> author_did),
    ranks_0 AS MATERIALIZED (
        SELECT account, sum(incoming)::BIGINT AS likers, sum(1 - incoming) AS liked, 1 / count(*) OVER () AS influence
        FROM (SELECT a AS account, 0 AS incoming FROM links UNION ALL SELECT b, 1 FROM links) GROUP BY account),
    {_PAGERANK_STEPS}
    SELECT account, likers, influence FROM ranks_10"""

AUDIENCE_OVERLAP = f"""
    WITH members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY company_id, product_id) AS accounts
        FROM (SELECT DISTINCT company_id, product_id, actor_did
              FROM bluesky_likes JOIN ({TRACKING_PLAN}) USING (query_hash)
              WHERE network = 'bluesky' AND post_uri IS NOT NULL AND actor_did IS NOT NULL))
    SELECT *, shared_accounts / (accounts + other_accounts - shared_accounts) AS jaccard,
           shared_accounts * (SELECT count(DISTINCT actor_did) FROM members) / (accounts * other_accounts) AS lift
    FROM (SELECT a.company_id, a.product_id, b.company_id AS other_company_id, b.product_id AS other_product_id,
                 a.accounts, b.accounts AS other_accounts, count(*) AS shared_accounts
          FROM members a JOIN members b USING (actor_did)
          WHERE a.company_id <> b.company_id OR a.product_id <> b.product_id GROUP BY ALL)"""

_CUES_WITH_MENTIONS = rf"""
    WITH lines AS (
        SELECT *, regexp_full_match(line, '\d\d:\d\d:\d\d,\d\d\d --> \d\d:\d\d:\d\d,\d\d\d') AS is_timing
        FROM (SELECT company_id, product_id, uri, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
              FROM (SELECT *, regexp_split_to_array(text, '\r?\n') AS split
                    FROM ({zones.UNIFY_PRODUCT_POSTS}) WHERE source = 'youtube'))),
    numbered AS (
        SELECT *, (count(*) FILTER (is_timing) OVER (PARTITION BY company_id, product_id, uri ORDER BY line_no))::INT
                      AS cue_no
        FROM lines),
    cues AS (
        SELECT company_id, product_id, uri, cue_no,
               regexp_extract_all(any_value(line) FILTER (is_timing), '\d+')::BIGINT[] AS t,
               string_agg(line, ' ' ORDER BY line_no) FILTER (NOT is_timing) AS cue_text
        FROM (FROM numbered WHERE cue_no > 0
              QUALIFY NOT bool_or({blank("line")})
                  OVER (PARTITION BY company_id, product_id, uri, cue_no ORDER BY line_no))
        GROUP BY 1, 2, 3, 4)
    SELECT company_id, product_id, uri, cue_no, ((t[1] * 60 + t[2]) * 60 + t[3]) * 1000 + t[4] AS start_ms,
           ((t[5] * 60 + t[6]) * 60 + t[7]) * 1000 + t[8] AS end_ms, list_sort(list(DISTINCT keyword)) AS keywords,
           cue_text
    FROM cues JOIN ({TRACKING_PLAN}) USING (company_id, product_id)
    WHERE contains(lower(cue_text), keyword) GROUP BY ALL"""

CAPTION_MENTIONS = f"""
    SELECT * EXCLUDE (compound, label), label AS sentiment FROM ({with_sentiment(_CUES_WITH_MENTIONS, "cue_text")})"""

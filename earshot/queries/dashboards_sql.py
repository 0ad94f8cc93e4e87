"""DuckDB SQL equivalents of the dashboard queries."""

from earshot.queries.catalog_sql import LISTED_PRODUCTS
from earshot.queries.common_sql import score
from earshot.queries.zones_sql import (
    LOAD_SENTIMENT_WAREHOUSE,
    UNIFY_PRODUCT_POSTS,
    WAREHOUSE_HISTORY,
)

PLATFORM_SHARE = f"""
    SELECT *, row_number() OVER (PARTITION BY company_id, product_id ORDER BY post_count DESC, platform)::INT AS place
    FROM (SELECT company_id, product_id, source AS platform, count(*) AS post_count
          FROM ({UNIFY_PRODUCT_POSTS}) GROUP BY ALL)"""

ENGAGEMENT_KPIS = f"""
    SELECT company_id, product_id, count(uri) AS total_posts, if(total_posts = 0, 0.0, avg(likes)) AS avg_likes,
           if(total_posts = 0, 0.0, avg(replies)) AS avg_replies, coalesce(min(platform), 'N/A') AS top_platform
    FROM ({LISTED_PRODUCTS}) LEFT JOIN ({UNIFY_PRODUCT_POSTS}) USING (company_id, product_id)
    LEFT JOIN (FROM ({PLATFORM_SHARE}) WHERE place = 1) USING (company_id, product_id)
    GROUP BY company_id, product_id"""

TOP_LIKED_POSTS = f"""
    SELECT company_id, product_id,
           row_number() OVER (PARTITION BY company_id, product_id
                              ORDER BY likes DESC NULLS LAST, transaction_timestamp, source, uri)::INT AS place,
           transaction_timestamp, source, uri, title, description, likes, replies
    FROM ({LOAD_SENTIMENT_WAREHOUSE}) QUALIFY place <= 10"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT company_id, product_id, sentiment, count(*) AS post_count FROM ({LOAD_SENTIMENT_WAREHOUSE}) GROUP BY ALL"""

SENTIMENT_VS_ENGAGEMENT = f"""
    SELECT company_id, product_id, source, uri, transaction_timestamp, author_uri, title, description, likes, views,
           shares, dislikes, reposts, quotes, replies, text_sentiment, title_sentiment, description_sentiment,
           sentiment, {score("sentiment")} AS sentiment_score
    FROM ({LOAD_SENTIMENT_WAREHOUSE})"""

DAILY_VOLUME = f"""
    SELECT company_id, product_id, transaction_timestamp::DATE AS load_date, source, count(*) AS post_count
    FROM ({WAREHOUSE_HISTORY}) GROUP BY ALL"""

ENGAGEMENT_MOMENTUM = f"""
    SELECT *, if(count(*) OVER w = 7, avg(likes) OVER w, NULL) AS likes_7d_avg,
           if(count(*) OVER w = 7, avg(replies) OVER w, NULL) AS replies_7d_avg
    FROM (SELECT company_id, product_id, transaction_timestamp, coalesce(sum(likes), 0)::BIGINT AS likes,
                 coalesce(sum(replies), 0)::BIGINT AS replies
          FROM ({WAREHOUSE_HISTORY}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY company_id, product_id ORDER BY transaction_timestamp ROWS 6 PRECEDING)"""

SENTIMENT_TREND = f"""
    SELECT company_id, product_id, transaction_timestamp::DATE AS load_date, avg({score("sentiment")}) AS avg_score
    FROM ({WAREHOUSE_HISTORY}) GROUP BY ALL"""

DASHBOARD_FILTER_OPTIONS = f"""
    SELECT company_id, product_id, list_sort(list(DISTINCT source)) AS platforms,
           min(transaction_timestamp)::DATE AS first_date, max(transaction_timestamp)::DATE AS last_date
    FROM ({WAREHOUSE_HISTORY}) GROUP BY ALL"""

RECENT_POSTS = f"""
    SELECT row_number() OVER (ORDER BY transaction_timestamp DESC, source, uri) AS place, transaction_timestamp,
           source, uri, author_uri, title, description, sentiment, likes, views, shares, dislikes, reposts, quotes,
           replies
    FROM ({WAREHOUSE_HISTORY})
    WHERE company_id = 'quorvane_labs' AND product_id = 'zelphi_phone' AND source IN ('bluesky', 'youtube')
      AND transaction_timestamp::DATE BETWEEN DATE '2025-03-18' AND DATE '2025-03-22'"""

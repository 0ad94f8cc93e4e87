"""Queries on the searchable archive of posts and their reply trees."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.functions.sentiment import label_of
from earshot.operators import search, threads
from earshot.operators.catalog import get_tracked_keywords
from earshot.operators.keywords import KeywordIndex
from earshot.operators.requests import PAGE_SIZE, create_requests_df, serve_requests
from earshot.operators.schedules import LOOKBACK_HOURS
from earshot.operators.search import FacetSearch, TermSearch
from earshot.operators.sentiment import with_sentiment_compound
from earshot.queries.inputs import QueryInputs

SEARCHES = {
    1: TermSearch("Zelphi", since=date(2025, 3, 10), until=date(2025, 3, 17)),
    2: TermSearch("CRÈMOVAX", since=date(2025, 3, 13)),
    3: TermSearch("zorvik+ (mini)", until=date(2025, 3, 20)),
    4: TermSearch("velk"),
}
FILTERS = {
    1: FacetSearch(author="newsbot.social.example"),
    2: FacetSearch(language="en", mentions=("helpdesk.social.example",)),
    3: FacetSearch(tags=("review", "unboxing")),
    4: FacetSearch(domain="shop.example"),
    5: FacetSearch(url="https://news.example/launch", language="en"),
}
REQUESTS = {
    1: {
        "term": "Zelphi",
        "language": "en",
        "since": "2025-03-05",
        "until": "2025-03-20",
        "sort": "top",
    },
    2: {"term": "velk", "tags": ["review"], "limit": 5},
    3: {"term": "orvuk", "limit": 0},
    4: {"term": "BATTERY", "limit": 25},
}
SCHEDULES = tuple(LOOKBACK_HOURS)
AS_OF = datetime(2025, 3, 23, 22, tzinfo=UTC)
CURSOR = {"created_at": datetime(2025, 3, 17, tzinfo=UTC), "uri": "post:m"}

_RESULT = ("keyword", "place", "uri", "created_at", "likes")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).read("post_archive")


def _match_catalog_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return KeywordIndex(
        get_tracked_keywords(QueryInputs(spark, data_dir).catalog())
    ).match(_posts(spark, data_dir))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's sentiment score (from -1 to 1) and label."""
    scored = with_sentiment_compound(
        _posts(spark, data_dir), "text", QueryInputs(spark, data_dir).lexicon()
    )
    return scored.select("uri", "compound", label_of("compound").alias("label"))


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and tracked keyword that it contains."""
    return _match_catalog_keywords(spark, data_dir).select(
        "uri", "keyword", "query_hash"
    )


def search_posts(
    spark: SparkSession, data_dir: str, searches: Mapping[int, TermSearch] = SEARCHES
) -> DataFrame:
    """Return the posts that match each search's term and time range."""
    matches = search.run_searches(_posts(spark, data_dir), "search_no", searches)
    return matches.select("search_no", "uri", "created_at", "author", "text")


def filter_post_facets(
    spark: SparkSession, data_dir: str, filters: Mapping[int, FacetSearch] = FILTERS
) -> DataFrame:
    """Return the posts that match each filter's author, language, mentions, tags or links."""
    matches = search.run_searches(_posts(spark, data_dir), "filter_no", filters)
    return matches.select("filter_no", "uri", "author", "created_at")


def lookback_posts(
    spark: SparkSession,
    data_dir: str,
    schedules: Sequence[str] = SCHEDULES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the posts in each schedule's lookback window."""
    window_posts = search.lookback_posts(_posts(spark, data_dir), schedules, as_of)
    return window_posts.select(
        "schedule", "uri", "created_at", "since_text", "until_text"
    )


def search_latest_page(
    spark: SparkSession,
    data_dir: str,
    cursor: Mapping[str, object] | None = CURSOR,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the next page of posts for each keyword, newest first, excluding posts with a null ``created_at``."""
    dated_posts = _match_catalog_keywords(spark, data_dir).filter(
        col("created_at").isNotNull()
    )
    return search.get_search_page(
        dated_posts, ["keyword"], "latest", limit, cursor
    ).select(*_RESULT, "has_more")


def search_top_posts(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the most liked posts for each keyword."""
    return search.get_search_page(
        _match_catalog_keywords(spark, data_dir), ["keyword"], "top", limit
    ).select(*_RESULT)


def search_by_relevance(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the most relevant posts for each keyword."""
    scored = search.with_relevance(_match_catalog_keywords(spark, data_dir))
    return search.get_search_page(scored, ["keyword"], "relevance", limit).select(
        *_RESULT, "relevance"
    )


def serve_search_requests(
    spark: SparkSession, data_dir: str, requests: Mapping[int, Mapping] = REQUESTS
) -> DataFrame:
    """Return all result pages for each search request, each with its next-page cursor."""
    return serve_requests(_posts(spark, data_dir), create_requests_df(spark, requests))


def conversation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies addressed to the author of each conversation's root post."""
    return threads.get_conversation_replies(_posts(spark, data_dir))


def post_thread(
    spark: SparkSession,
    data_dir: str,
    min_likes: int = 100,
    depth: int = 6,
    parent_height: int = 10,
) -> DataFrame:
    """Return the replies and ancestors of every post with at least ``min_likes`` likes."""
    posts = _posts(spark, data_dir)
    return threads.post_thread(
        posts, posts.filter(col("likes") >= min_likes), depth, parent_height
    )


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's thread root, depth and thread size."""
    return threads.resolve_thread_roots(_posts(spark, data_dir))

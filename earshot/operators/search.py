"""Search the post archive by term, facet, time range and keyword."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    exists,
    greatest,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    when,
)

from earshot.functions.text import link_host, tokens
from earshot.functions.times import to_utc, format_iso, timestamp_literal
from earshot.operators.frames import all_of, tag_matches
from earshot.operators.ranking import top_n_per_group
from earshot.operators.schedules import LOOKBACK_HOURS, validate_schedule

# Columns for each sort order, all descending with nulls last. Ties are broken by uri, ascending.
SORT_COLUMNS = {
    "latest": ("created_at",),
    "top": ("likes", "created_at"),
    "relevance": ("relevance", "created_at"),
}

# BM25 parameters: term frequency saturation (k1), length normalization (b) and typical post length in words.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
TYPICAL_WORDS = 15
# Weight of a substring match inside another word, and weight of the log-scaled like count.
PARTIAL_MENTION, POPULARITY_WEIGHT = 0.1, 0.05


@dataclass(frozen=True)
class TermSearch:
    """Case-insensitive substring search, optionally bounded by ``since`` (inclusive) and ``until`` (exclusive)."""

    term: str
    since: date | datetime | None = None
    until: date | datetime | None = None

    def condition(self) -> Column:
        return _in_time_range("created_at", self.since, self.until) & lower(
            "text"
        ).contains(lower(lit(self.term)))


@dataclass(frozen=True)
class FacetSearch:
    """Exact-match search on all the given facets. Subdomains of ``domain`` do not match."""

    author: str | None = None
    language: str | None = None
    mentions: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()
    domain: str | None = None
    url: str | None = None

    def condition(self) -> Column:
        facets = {
            "langs": [self.language],
            "mentions": self.mentions,
            "tags": self.tags,
            "links": [self.url],
        }
        conditions = [
            array_contains(name, value)
            for name, values in facets.items()
            for value in values
            if value is not None
        ]
        if self.author is not None:
            conditions.append(col("author") == self.author)
        if self.domain is not None:
            conditions.append(
                exists("links", lambda link: link_host(link) == self.domain)
            )
        return all_of(conditions)


@dataclass(frozen=True)
class LookbackSearch:
    """Search for posts within the lookback window of a scheduled run."""

    schedule: str
    as_of: datetime

    def __post_init__(self) -> None:
        validate_schedule(self.schedule)

    @property
    def since(self) -> datetime:
        return to_utc(self.as_of) - timedelta(hours=LOOKBACK_HOURS[self.schedule])

    def condition(self, time_column: str = "created_at") -> Column:
        return _in_time_range(time_column, self.since, self.as_of)


Search = TermSearch | FacetSearch | LookbackSearch


def _in_time_range(
    time_column: str, since: date | datetime | None, until: date | datetime | None
) -> Column:
    after = col(time_column) >= timestamp_literal(since) if since else lit(True)
    before = col(time_column) < timestamp_literal(until) if until else lit(True)
    return after & before


def find_posts(posts: DataFrame, *searches: Search) -> DataFrame:
    """Return the posts that match all the searches."""
    return posts.filter(all_of(search.condition() for search in searches))


def run_searches(
    posts: DataFrame, key_column: str, searches: Mapping[int | str, Search]
) -> DataFrame:
    """Run several searches in one scan. Return one row per post and matching search, with its key in ``key_column``."""
    return tag_matches(
        posts, key_column, {key: search.condition() for key, search in searches.items()}
    )


def lookback_posts(
    posts: DataFrame, schedules: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return the posts in each schedule's lookback window, with the bounds formatted for the networks' APIs."""
    windows = {schedule: LookbackSearch(schedule, as_of) for schedule in schedules}
    since = coalesce(
        *(
            when(col("schedule") == key, format_iso(timestamp_literal(w.since)))
            for key, w in windows.items()
        )
    )
    bounds = {"since_text": since, "until_text": format_iso(timestamp_literal(as_of))}
    return run_searches(posts, "schedule", windows).withColumns(bounds)


def with_relevance(matches: DataFrame) -> DataFrame:
    """Add a ``relevance`` score for each post and the ``keyword`` it matched.

    The score is based on the BM25 term weight: repeated matches have diminishing returns, and shorter posts score
    higher. IDF is omitted because it is constant per keyword. Substring matches inside longer words are probably
    accidental and are down-weighted. Likes add a small boost.
    """
    text = lower("text")
    escaped_keyword = regexp_replace("keyword", r"\p{Punct}", r"\\$0")
    word_char = r"[\p{L}\p{N}]"
    whole_word_count = regexp_count(
        text, concat(lit(f"(?<!{word_char})"), escaped_keyword, lit(f"(?!{word_char})"))
    )
    substring_count = (
        octet_length(text) - octet_length(replace(text, "keyword"))
    ) / octet_length("keyword")
    term_frequency = (
        1 - PARTIAL_MENTION
    ) * whole_word_count + PARTIAL_MENTION * substring_count
    length_norm = (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size(tokens("text")) / TYPICAL_WORDS
    )
    popularity_boost = 1 + POPULARITY_WEIGHT * log1p(greatest("likes", lit(0)))
    term_weight = (
        term_frequency * (SATURATION + 1) / (term_frequency + SATURATION * length_norm)
    )
    return matches.withColumn("relevance", F.round(term_weight * popularity_boost, 6))


def get_search_page(
    posts: DataFrame,
    by: Sequence[str],
    sort: str,
    limit: int,
    cursor: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the next ``limit`` posts per group, with their rank in ``place`` and a per-group ``has_more`` flag.

    ``cursor`` holds the sort columns and ``uri`` of the last post on the previous page. Keyset pagination neither
    skips nor repeats a post, and costs the same for every page.
    """
    if sort not in SORT_COLUMNS:
        raise ValueError(f"Unknown sort {sort!r}; choose from {list(SORT_COLUMNS)}")
    if cursor is not None:
        posts = posts.filter(_after_cursor(SORT_COLUMNS[sort], cursor))
    order = [*map(desc_nulls_last, SORT_COLUMNS[sort]), "uri"]
    page_with_lookahead = top_n_per_group(posts, by, order, limit + 1)
    has_more = F.max("place").over(Window.partitionBy(*by)) > limit
    return page_with_lookahead.withColumn("has_more", has_more).filter(
        col("place") <= limit
    )


def _after_cursor(columns: Sequence[str], cursor: Mapping[str, object]) -> Column:
    is_after = col("uri") > cursor["uri"]
    for name in reversed(columns):
        column, value = col(name), cursor[name]
        if value is None:
            is_after = column.isNull() & is_after
        else:
            bound = timestamp_literal(value) if isinstance(value, date) else lit(value)
            is_after = (
                column.isNull() | (column < bound) | ((column == bound) & is_after)
            )
    return is_after

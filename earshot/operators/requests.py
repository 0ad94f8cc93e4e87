"""Batch processing of user search requests.

A request is a JSON object with any of the ``REQUEST_FIELDS``. Each request is a row, equi-joined to posts on its
search term if it has one, or otherwise on one of its facets. The remaining predicates are applied after the join.
"""

import json
import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from earshot.functions.payloads import parse_json_object
from earshot.functions.text import is_blank, is_filled, link_host
from earshot.functions.times import parse_iso
from earshot.operators.frames import all_of, with_column_evaluated_once
from earshot.operators.joins import broadcast_if_small, lookup_join
from earshot.operators.keywords import KeywordIndex
from earshot.operators.ranking import with_row_number
from earshot.schemas import to_ddl
from earshot.sources.scratch import materialize

log = logging.getLogger(__name__)

REQUEST_FIELDS = {
    **dict.fromkeys(
        ["term", "since", "until", "author", "language", "mention"], "string"
    ),
    "tags": "array<string>",
    **dict.fromkeys(["domain", "url", "sort"], "string"),
    "limit": "int",
    "cursor": "string",
}
SORT_OPTIONS = ("latest", "top")
PAGE_SIZE = 100

_CURSOR_SCHEMA = (
    "sort: string, rank: struct<likes: bigint, micros: bigint>, uri: string"
)
_RESULT_COLUMNS = ("uri", "created_at", "author", "likes", "text")


def create_requests_df(
    spark: SparkSession, requests: Mapping[int, Mapping]
) -> DataFrame:
    """Create a DataFrame of ``request_no`` and JSON ``request`` from requests keyed by number."""
    payloads = [
        json.dumps(request, default=lambda timestamp: timestamp.isoformat())
        for request in requests.values()
    ]
    columns = {
        "request_no": pa.array(list(requests), pa.int32()),
        "request": pa.array(payloads, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a JSON Lines file, using the 1-based line number as ``request_no``."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = with_row_number(
        spark.read.text(path).select("value", position.alias("position")),
        [],
        ["position"],
    )
    return lines.filter(~is_blank("value")).selectExpr(
        "int(place) AS request_no", "value AS request"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into typed fields with defaults. ``problem`` holds the validation error, or null if valid."""
    parsed = with_column_evaluated_once(
        requests, "given", parse_json_object("request", to_ddl(REQUEST_FIELDS))
    )
    type_check = from_json(
        "request",
        f"{to_ddl(REQUEST_FIELDS)}, trouble string",
        {"columnNameOfCorruptRecord": "trouble"},
    )
    typed = parsed.select("*", "given.*").withColumns(
        {
            "since": _parse_timestamp("since"),
            "until": _parse_timestamp("until"),
            "sort": coalesce("sort", lit(SORT_OPTIONS[0])),
            "limit": coalesce("limit", lit(PAGE_SIZE)),
            "cursor": parse_json_object(unhex("cursor").cast("string"), _CURSOR_SCHEMA),
        }
    )

    def failed_to_parse(field: str, parsed_value: Column) -> Column:
        return col(f"given.{field}").isNotNull() & parsed_value.isNull()

    error_conditions = {
        "not one JSON object": col("given").isNull(),
        "unknown field": size(
            array_except(json_object_keys("request"), lit(list(REQUEST_FIELDS)))
        )
        > 0,
        "field of the wrong type": type_check["trouble"].isNotNull(),
        "limit below 1": col("limit") < 1,
        "unknown sort": ~col("sort").isin(*SORT_OPTIONS),
        "unreadable time": failed_to_parse("since", col("since"))
        | failed_to_parse("until", col("until")),
        "no cursor of this sort": failed_to_parse(
            "cursor", expr("if(cursor.sort = sort, cursor.uri, NULL)")
        ),
    }
    first_error = coalesce(
        *(when(condition, reason) for reason, condition in error_conditions.items())
    )
    return typed.select("request_no", *REQUEST_FIELDS, first_error.alias("problem"))


def serve_requests(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all pages of matching posts for each valid request, and log the error for each invalid one.

    Every page except the last has a ``next_cursor``. Pass it as the same request's ``cursor`` to resume after that page.
    """
    validated = materialize(validate_requests(requests), "requests")
    for request_no, error in (
        validated.select("request_no", "problem")
        .dropna()
        .hint("rebalance")
        .toLocalIterator()
    ):
        log.warning("Request %d is invalid: %s", request_no, error)
    matches = _candidates(posts, validated.filter(col("problem").isNull())).filter(
        _matches_request()
    )

    # Structs sort with nulls lowest, so posts with null likes or timestamps come last in descending order.
    likes = when(col("request.sort") == "top", col("likes"))
    rank = struct(likes.alias("likes"), unix_micros("created_at").alias("micros"))
    cursor = col("request.cursor")
    is_after_cursor = (
        cursor.isNull()
        | (rank < cursor["rank"])
        | (rank == cursor["rank"]) & (col("uri") > cursor["uri"])
    )
    ranked = matches.filter(is_after_cursor).select(
        "request_no",
        "request.sort",
        "request.limit",
        rank.alias("rank"),
        *_RESULT_COLUMNS,
    )
    numbered = with_row_number(
        materialize(ranked, "found"), ["request_no"], [desc("rank"), "uri"]
    )
    paginated = numbered.withColumn("page_no", expr("(place - 1) div limit + 1"))

    totals = paginated.groupBy("request_no").agg(count("*").alias("total"))
    page_ends = lookup_join(
        paginated.filter("place % limit = 0"), totals, ["request_no"]
    ).filter("place < total")
    next_cursor = lower(F.hex(to_json(struct("sort", "rank", "uri")))).alias(
        "next_cursor"
    )
    page_key = ["request_no", "page_no"]
    return paginated.join(
        page_ends.select(*page_key, next_cursor), page_key, "left"
    ).select(
        *page_key,
        expr("int((place - 1) % limit + 1) AS place"),
        *_RESULT_COLUMNS,
        "next_cursor",
    )


def _parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp, treating a date-only value as midnight UTC."""
    return coalesce(parse_iso(column), parse_iso(concat(column, lit("T00:00:00"))))


def _facet_columns() -> dict[str, tuple[Column, Column]]:
    """Map each facet to its (request values, post values) columns, most selective facet first."""
    return {
        "url": (array("request.url"), col("links")),
        "author": (array("request.author"), array("author")),
        "mention": (array("request.mention"), col("mentions")),
        "tags": (col("request.tags"), col("tags")),
        "domain": (
            array("request.domain"),
            transform("links", lambda link: link_host(link)),
        ),
        "language": (array("request.language"), col("langs")),
    }


def _facet_join_keys(side: int) -> Column:
    """Build facet join keys for a request (side 0) or post (side 1), ending with an empty key meaning no facet."""

    def build_keys(name: str, values: Column) -> Column:
        return transform(
            coalesce(values, array()), lambda value: concat(lit(f"{name}:"), value)
        )

    return array_compact(
        concat(
            *(
                build_keys(name, sides[side])
                for name, sides in _facet_columns().items()
            ),
            lit([""]),
        )
    )


def _candidates(posts: DataFrame, valid_requests: DataFrame) -> DataFrame:
    requests = valid_requests.select(
        "request_no",
        struct(*REQUEST_FIELDS).alias("request"),
        lower("term").alias("keyword"),
    )
    term_requests = requests.filter(is_filled("keyword"))
    facet_requests = requests.filter(~is_filled("keyword"))
    term_matches = (
        KeywordIndex(term_requests.select("keyword").distinct())
        .match(posts)
        .join(broadcast_if_small(term_requests), "keyword")
    )
    if facet_requests.isEmpty():
        return term_matches
    keyed_posts = posts.withColumn("key", explode(array_distinct(_facet_join_keys(1))))
    facet_matches = keyed_posts.join(
        broadcast_if_small(facet_requests.withColumn("key", _facet_join_keys(0)[0])),
        "key",
    )
    return term_matches.unionByName(facet_matches, allowMissingColumns=True)


def _matches_request() -> Column:
    since = col("request.since")
    until = col("request.until")
    created_at = col("created_at")
    facets = _facet_columns().values()
    missing_values = (
        array_except(array_compact(required), coalesce(actual, array()))
        for required, actual in facets
    )
    in_time_range = (since.isNull() | (created_at >= since)) & (
        until.isNull() | (created_at < until)
    )
    return in_time_range & all_of(get(values, 0).isNull() for values in missing_values)

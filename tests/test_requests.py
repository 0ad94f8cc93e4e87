import json

import pytest
from pyspark.sql.functions import isnotnull

from earshot.operators.requests import (
    validate_requests,
    read_requests,
    create_requests_df,
    serve_requests,
)
from earshot.operators.search import FacetSearch, find_posts
from earshot.queries import archive, archive_sql
from earshot.queries.inputs import QueryInputs
from tests.support import assert_same_rows, collect_rows, run_sql, collect_values


@pytest.fixture
def posts(spark, odd_dir):
    return QueryInputs(spark, odd_dir).read("post_archive")


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_pages_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    pages = archive.serve_search_requests(spark, input_dir).withColumn(
        "has_cursor", isnotnull("next_cursor")
    )
    assert_same_rows(
        pages.drop("next_cursor"), run_sql(input_dir, archive_sql.SEARCH_REQUEST_PAGES)
    )


@pytest.mark.parametrize("sort", ["latest", "top"])
def test_every_cursor_resumes_at_next_page(spark, posts, sort):
    params = {"sort": sort, "limit": 7}
    all_rows = collect_rows(
        serve_requests(posts, create_requests_df(spark, {0: params})),
        "page_no",
        "place",
        "uri",
        "next_cursor",
    )
    cursors = {page: cursor for page, _, _, cursor in all_rows if cursor}
    assert len(all_rows) == posts.count() and len(cursors) == all_rows[-1][0] - 1

    cursor_requests = {
        page: {**params, "cursor": cursor} for page, cursor in cursors.items()
    }
    resumed_df = serve_requests(posts, create_requests_df(spark, cursor_requests))
    expected = [
        (cursor_page, page - cursor_page, position, uri)
        for cursor_page in cursors
        for page, position, uri, _ in all_rows
        if page > cursor_page
    ]
    assert collect_rows(resumed_df, "request_no", "page_no", "place", "uri") == expected


def test_requests_without_search_term_filter_by_facets(spark, posts):
    cases = [
        ({"author": "ann", "language": "en"}, FacetSearch(author="ann", language="en")),
        (
            {"mention": "helpdesk.social.example"},
            FacetSearch(mentions=("helpdesk.social.example",)),
        ),
        (
            {"term": "", "tags": ["review", "unboxing"]},
            FacetSearch(tags=("review", "unboxing")),
        ),
        ({"domain": "shop.example", "tags": []}, FacetSearch(domain="shop.example")),
        (
            {"url": "https://news.example/launch"},
            FacetSearch(url="https://news.example/launch"),
        ),
    ]
    requests = create_requests_df(spark, dict(enumerate(params for params, _ in cases)))
    result_rows = collect_rows(serve_requests(posts, requests), "request_no", "uri")
    for case_index, (_, facets) in enumerate(cases):
        actual_uris = [
            uri for request_no, uri in result_rows if request_no == case_index
        ]
        assert actual_uris == collect_values(find_posts(posts, facets), "uri") != []


def test_invalid_requests_in_file_are_reported_and_valid_requests_are_served(
    spark, posts, tmp_path, caplog
):
    # The invalid requests are synthetic test data.
    expected_errors = {
        '{"term": "good"': "not one JSON object",
        '{"trem": "good"}': "unknown field",
        '{"tags": "review"}': "field of the wrong type",
        '{"limit": 0}': "limit below 1",
        '{"sort": "oldest"}': "unknown sort",
        '{"since": "last week"}': "unreadable time",
        '{"cursor": "zz"}': "no cursor of this sort",
        json.dumps({"term": "good", "until": "2025-03-20T00:00:00+01:00"}): None,
    }
    (tmp_path / "requests.jsonl").write_text("\n" + "\n".join(expected_errors))
    requests = read_requests(spark, str(tmp_path / "requests.jsonl"))
    assert collect_rows(validate_requests(requests), "request_no", "problem") == list(
        enumerate(expected_errors.values(), 2)
    )
    assert set(collect_values(serve_requests(posts, requests), "request_no")) == {9}
    assert "Request 6 is invalid: unknown sort" in caplog.text

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from earshot.operators import search
from earshot.operators.keywords import KeywordIndex
from earshot.queries import archive
from earshot.schemas import POST_ARCHIVE
from tests.support import at, create_df, sort_rows, collect_rows, collect_values


@pytest.fixture(scope="module", params=["broadcast", "shuffled"])
def matches(request, spark):
    def match_keywords(keywords, texts):
        keywords_df = create_df(
            spark, {"keyword": "string"}, [(keyword,) for keyword in keywords]
        )
        index = KeywordIndex(
            keywords_df, max_broadcast=100 if request.param == "broadcast" else 0
        )
        return collect_rows(
            index.match(
                create_df(spark, {"text": "string"}, [(text,) for text in texts])
            ),
            "text",
            "keyword",
        )

    return match_keywords


def test_keyword_matching_is_literal_and_case_insensitive(matches):
    keywords = ["velk", "velk boots", "2.0", "100%_", "crème", "é", ""]
    texts = [
        "TravelKit velk",
        "VELK BOOTS",
        "2x0 100%x",
        "2.0 100%_",
        "CRÈME",
        "creme vel",
        "É",
        "",
        None,
    ]
    assert matches(keywords, texts) == [
        ("2.0 100%_", "100%_"),
        ("2.0 100%_", "2.0"),
        ("CRÈME", "crème"),
        ("TravelKit velk", "velk"),
        ("VELK BOOTS", "velk"),
        ("VELK BOOTS", "velk boots"),
        ("É", "é"),
    ]


def test_empty_keyword_list_matches_nothing(matches):
    assert matches([], ["anything"]) == []


def test_matches_keyword_at_end_of_long_text(matches):
    assert [
        keyword for _, keyword in matches(["velk", "abab"], ["ab" * 100_000 + "velk"])
    ] == ["abab", "velk"]


@given(
    st.sets(st.text("abé😀 ", min_size=1, max_size=6), min_size=15, max_size=30),
    st.lists(st.text("abABéÉ😀 ", max_size=25), min_size=40),
)
def test_matches_equal_brute_force(matches, keywords, texts):
    expected = [
        (text, keyword)
        for text in texts
        for keyword in keywords
        if keyword in text.lower()
    ]
    assert matches(keywords, texts) == sort_rows(expected)


def test_search_filters_combine_and_use_half_open_time_ranges(spark):
    posts_df = create_df(
        spark,
        POST_ARCHIVE,
        [
            {
                "uri": "start",
                "text": "ZELPHI",
                "created_at": at("2025-03-10"),
                "tags": ["a", "b"],
            },
            {
                "uri": "end",
                "text": "zelphi",
                "created_at": at("2025-03-11"),
                "tags": ["a"],
            },
            {
                "uri": "undated",
                "text": "zelphi",
                "links": [None, "https://Shop.example/x"],
            },
        ],
    )

    def find_uris(*searches):
        return collect_values(search.find_posts(posts_df, *searches), "uri")

    assert find_uris(search.TermSearch("Zelphi")) == ["end", "start", "undated"]
    assert find_uris(
        search.TermSearch("zelphi", date(2025, 3, 10), date(2025, 3, 11))
    ) == ["start"]
    assert find_uris(
        search.FacetSearch(tags=("a", "b")),
        search.LookbackSearch("@daily", at("2025-03-11")),
    ) == ["start"]
    assert find_uris(search.FacetSearch(domain="shop.example")) == ["undated"]


def test_rejects_unknown_schedule_and_sort_order(spark):
    posts_df = create_df(spark, POST_ARCHIVE, [])
    with pytest.raises(ValueError, match="@yearly"):
        search.lookback_posts(posts_df, ["@daily", "@yearly"], at("2025-03-11"))
    with pytest.raises(ValueError, match="oldest"):
        search.get_search_page(posts_df, [], "oldest", 1)


@pytest.mark.parametrize("sort", ["latest", "top"])
def test_pagination_has_no_gaps_or_duplicates(spark, sort):
    timestamps = [None, at("2025-03-10"), at("2025-03-11")]
    likes = [None, 5]
    rows = [
        {
            "uri": f"post:{i}",
            "author": "a",
            "created_at": timestamps[i % 3],
            "likes": likes[i % 2],
        }
        for i in range(15)
    ]
    posts_df = create_df(spark, POST_ARCHIVE, rows)
    all_uris = [
        uri
        for _, uri in collect_rows(
            search.get_search_page(posts_df, ["author"], sort, 100), "place", "uri"
        )
    ]

    seen_uris, cursor = [], None
    while cursor is None or cursor["has_more"]:
        page = (
            search.get_search_page(posts_df, ["author"], sort, 3, cursor)
            .orderBy("place")
            .toArrow()
            .to_pylist()
        )
        seen_uris = seen_uris + [post["uri"] for post in page]
        cursor = page[-1]
    assert seen_uris == all_uris and len(set(seen_uris)) == 15


def test_relevance_prefers_repeated_whole_word_matches_in_short_posts(spark):
    texts = [
        "velk+ boots by Velk+",
        "velk+ boots, much liked",
        "velk+ boots, not liked",
        "velk+ " + "and so on " * 9,
        "travelk+it",
    ]
    rows = [
        {"uri": str(9 - i), "text": text, "likes": 9 if "much" in text else None}
        for i, text in enumerate(texts)
    ]
    scored_df = search.with_relevance(
        create_df(spark, POST_ARCHIVE, rows).withColumn("keyword", lit("velk+"))
    )
    page_df = search.get_search_page(scored_df, ["keyword"], "relevance", 5)
    assert collect_rows(page_df, "place", "text") == list(enumerate(texts, 1))


def test_relevance_pages_are_full_sorted_and_contain_only_matches(spark, odd_dir):
    matched_pairs = collect_rows(
        archive.match_keywords(spark, odd_dir), "keyword", "uri"
    )
    results = collect_rows(
        archive.search_by_relevance(spark, odd_dir, limit=20),
        "keyword",
        "place",
        "uri",
        "relevance",
    )
    assert {(keyword, uri) for keyword, _, uri, _ in results} <= set(matched_pairs)
    for keyword in {keyword for keyword, _ in matched_pairs}:
        page_scores = [
            relevance
            for row_keyword, _, _, relevance in results
            if row_keyword == keyword
        ]
        assert len(page_scores) == min(
            20, sum(row_keyword == keyword for row_keyword, _ in matched_pairs)
        )
        assert page_scores == sorted(page_scores, reverse=True) and page_scores[-1] > 0

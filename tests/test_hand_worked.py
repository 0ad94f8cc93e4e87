"""Test ingestion, reports and audits against hand-computed results for a small synthetic dataset."""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from earshot.queries.registry import get_all_queries
from tests.odd_tables import LEXICON, keyword_hash, product, write_tables
from tests.support import at, sort_rows, collect_rows

ONE, TWO, GONE = map(keyword_hash, ("one", "two", "gone"))
EARLY, LATE = at("2025-03-04"), at("2025-03-20")
FIRST_WEEK = "2025-03-09T23:59:59Z"
SECOND_WEEK = "2025-03-09T23:00:00-01:00"
PHONE, LAMP = ("acme", "phone"), ("acme", "lamp")

CAPTIONS = (
    "1\r\n00:00:01,500 --> 00:01:00,000\r\nTwo is\r\ngood, ONE too\r\n \r\none after a blank line\n"
    "00:01:00,000 --> 00:02:00,000\n"
    "99:00:00,001 --> 99:00:00,002\nbad phone\n00:00:00,000 --> 00:00:01,000 x"
)

RESPONSES = [
    (
        "bluesky_search",
        None,
        {"posts": [{"uri": "p", "record": {"createdAt": "then"}, "likeCount": 3}, {}]},
    ),
    ("bluesky_search", None, {"error": "RateLimit"}),
    (
        "bluesky_likes",
        "p",
        {
            "likes": [
                {"actor": {"did": "ann", "display_name": "Ann"}, "created_at": "now"}
            ]
        },
    ),
    ("bluesky_likes", "never found", {"likes": [{"actor": {"did": "bob"}}]}),
    (
        "twitter_search",
        None,
        {"data": [{"id": "1", "text": "hi", "public_metrics": {"retweet_count": 2}}]},
    ),
    ("twitter_search", None, {"data": []}),
    (
        "youtube_search",
        None,
        {
            "items": [
                {"id": {"videoId": "v"}, "snippet": {"title": "T", "tags": ["a", "b"]}},
                {},
            ]
        },
    ),
    ("youtube_stats", None, {"items": [{"id": "v", "statistics": {"viewCount": "1"}}]}),
    (
        "youtube_stats",
        None,
        {"items": [{"id": "v", "statistics": {"viewCount": "2", "likeCount": "n/a"}}]},
    ),
    (
        "youtube_comments",
        "v",
        {"items": [{"id": "t", "snippet": {"totalReplyCount": 4}}]},
    ),
]


def make_landing_row(query_hash: str, fetched_at=EARLY, **fields) -> dict:
    return {"query_hash": query_hash, "fetched_at": fetched_at, **fields}


def like(query_hash: str, post_uri: str, actor_did: str, fetched_at=EARLY) -> dict:
    return make_landing_row(
        query_hash,
        fetched_at,
        post_uri=post_uri,
        actor_did=actor_did,
        created_at=FIRST_WEEK,
    )


def message(offset: int, topic: str, value: str) -> tuple:
    return (topic, 0, offset, None, value, LATE)


TABLES = {
    "companies": [
        (0, "acme", [product("phone", ["one", "two"]), product("lamp", ["two"])])
    ],
    "sentiment_lexicon": LEXICON,
    "api_pages": [
        (n, endpoint, ONE, parent, json.dumps(body), EARLY)
        for n, (endpoint, parent, body) in enumerate(RESPONSES)
    ],
    "caption_tracks": [
        ("v", 0, "en", "typed"),
        ("v", 1, "a.en", "heard"),
        ("w", 0, "de", "x"),
        ("w", 1, "en-GB", "y"),
    ],
    "bluesky_posts": [
        make_landing_row(
            ONE,
            uri="a",
            text="good",
            created_at=FIRST_WEEK,
            author_did="ann",
            like_count=2,
        ),
        make_landing_row(
            TWO,
            uri="a",
            text="good",
            created_at=FIRST_WEEK,
            author_did="ann",
            like_count=2,
        ),
        make_landing_row(
            ONE, LATE, uri="b", text="bad", created_at=SECOND_WEEK, author_did="bob"
        ),
        make_landing_row(
            ONE, LATE, uri="b", text="bad", created_at=SECOND_WEEK, author_did="bob"
        ),
        make_landing_row(GONE, uri="no text", created_at=FIRST_WEEK),
    ],
    "bluesky_likes": [
        like(ONE, "a", "x"),
        like(ONE, "a", "y", LATE),
        like(TWO, "a", "x"),
        like(TWO, "lost", "z"),
    ],
    "twitter_posts": [
        make_landing_row(ONE, uri="1", text="good", created_at=FIRST_WEEK)
    ],
    "youtube_videos": [
        make_landing_row(
            ONE, video_id="v", title="good", published_at=SECOND_WEEK, captions=CAPTIONS
        )
    ],
    "youtube_comments": [
        make_landing_row(
            ONE,
            thread_id=text,
            video_id="v",
            comment_text=text,
            published_at=SECOND_WEEK,
        )
        for text in ("good", "very good", "bad", "plain", " ")
    ],
    "media_blobs": [
        (0, ONE, "videos", "v.mp4", b"film", EARLY),
        (1, ONE, "audios", "v.mp3", None, EARLY),
    ],
    "topic_records": [
        message(
            0, f"youtube-{TWO}", json.dumps({"videoId": "v", "publishedAt": FIRST_WEEK})
        ),
        message(1, f"youtube-{TWO}", '{"videoId": "v", "publishedAt": " "}'),
        message(2, f"bluesky-{GONE}", "{"),
    ],
    "post_archive": [
        {
            "uri": "1",
            "created_at": at("2025-03-01T23:59"),
            "tags": ["Sale", "sale", "flat"],
        },
        {"uri": "2", "created_at": at("2025-03-02"), "tags": ["sale", "flat"]},
        {"uri": "3", "created_at": at("2025-03-02"), "tags": ["SALE", "new", ""]},
    ],
}

EXPECTED = {
    "ingest_bluesky_posts": [
        (ONE, "p", None, "then", None, None, None, 3, None, None, None),
        (ONE, *[None] * 10),
    ],
    "ingest_bluesky_likes": [(ONE, "p", "ann", None, "Ann", "now")],
    "ingest_twitter_posts": [(ONE, "1", "hi", None, None, None, 2)],
    "ingest_youtube_videos": [
        (
            ONE,
            "v",
            "T",
            "",
            "https://video.example/watch?v=v",
            None,
            None,
            "a,b",
            "",
            2,
            None,
            0,
            None,
            None,
            "heard",
        )
    ],
    "ingest_youtube_comments": [
        (ONE, "t", "v", None, "Unknown", None, 0, 4, "Unknown")
    ],
    "latest_video_stats": [("v", 2, None, 0, None, None)],
    "pick_caption_track": [("v", 1, "a.en", "heard"), ("w", 1, "en-GB", "y")],
    "response_audit": [
        (endpoint, EARLY.date(), *counts)
        for endpoint, counts in {
            "bluesky_search": (2, 1, 0, 2),
            "bluesky_likes": (2, 0, 0, 2),
            "twitter_search": (2, 0, 1, 1),
            "youtube_search": (1, 0, 0, 2),
            "youtube_stats": (2, 0, 0, 2),
            "youtube_comments": (1, 0, 0, 1),
        }.items()
    ],
    "weekly_product_report": [
        (*PHONE, date(2025, 3, 3), 1, 1, 0, 2, 1.0, None, 1, 0.5),
        (*PHONE, date(2025, 3, 10), 2, 1, 1, 0, 0.0, 1.0, 1, 1.0),
        (*LAMP, date(2025, 3, 3), 1, 1, 0, 1, 1.0, None, 1, 0.5),
    ],
    "snapshot_changes": [
        (*PHONE, "bluesky", "a", "changed", 0, 1, 0),
        (*PHONE, "bluesky", "b", "new", 0, 0, 0),
    ],
    "like_count_reconciliation": [
        (ONE, "a", 2, 2, 0, "equal"),
        (ONE, "b", 0, 0, 0, "equal"),
        (TWO, "a", 2, 1, -1, "fewer"),
        (TWO, "lost", None, 1, None, "no_post"),
    ],
    "keyword_yield": [
        (*PHONE, "one", 3, 2),
        (*PHONE, "two", 1, 0),
        (*LAMP, "two", 1, 1),
    ],
    "comment_sentiment_by_video": [(ONE, "v", "positive", 5, 2, 1, 1, 0.25)],
    "top_product_authors": [
        (*PHONE, "bluesky", 1, "ann", 1, 2, 0),
        (*PHONE, "bluesky", 2, "bob", 1, 0, 0),
        (*LAMP, "bluesky", 1, "ann", 1, 1, 0),
    ],
    "trending_tags": [
        (date(2025, 3, 1), 1, "flat", 1, 0),
        (date(2025, 3, 1), 2, "sale", 1, 0),
        (date(2025, 3, 2), 1, "sale", 2, 1),
        (date(2025, 3, 2), 2, "new", 1, 0),
    ],
    "cleaning_audit": [
        ("bluesky_posts", ONE, 3, 0, 1, 2, 0),
        ("bluesky_posts", TWO, 1, 0, 0, 1, 0),
        ("bluesky_posts", GONE, 1, 1, 0, 0, 0),
        ("bluesky_likes", ONE, 2, 0, 0, 2, 0),
        ("bluesky_likes", TWO, 2, 0, 0, 2, 0),
        ("twitter_posts", ONE, 1, 0, 0, 1, 0),
        ("youtube_videos", ONE, 1, 0, 0, 1, 0),
        ("youtube_comments", ONE, 5, 0, 0, 5, 0),
    ],
    "untracked_data": [
        ("bluesky_posts", GONE, 1, "keyword_not_tracked"),
        ("twitter_posts", ONE, 1, "network_not_allowed"),
    ],
    "attachment_audit": [
        (*PHONE, "video_attachments", 1, 0),
        (*PHONE, "image_attachments", 1, 1),
        (*PHONE, "audio_attachments", 1, 1),
    ],
    "message_audit": [
        (f"youtube-{TWO}", "youtube-videos", 2, 1, 2),
        (f"bluesky-{GONE}", "bluesky-posts", 1, 1, 0),
    ],
    "audience_overlap": [
        (*PHONE, *LAMP, 3, 2, 2, 2 / 3, 1.0),
        (*LAMP, *PHONE, 2, 3, 2, 2 / 3, 1.0),
    ],
    "caption_mentions": [
        (
            *PHONE,
            "v",
            1,
            1500,
            60_000,
            ["one", "two"],
            "Two is good, ONE too",
            "positive",
        ),
        (
            *PHONE,
            "v",
            3,
            356_400_001,
            356_400_002,
            ["one"],
            "bad phone 00:00:00,000 --> 00:00:01,000 x",
            "negative",
        ),
    ],
    "publish_product_media": [
        (
            "exploitation/acme/phone/videos/youtube/v.mp4",
            *PHONE,
            ONE,
            4,
            hashlib.sha256(b"film").hexdigest(),
        )
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("few"), TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, input_dir)),
                get_all_queries()[name],
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(EXPECTED[name])

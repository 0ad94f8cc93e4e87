"""Small edge-case tables with nulls, ties, duplicates, cycles, malformed JSON and special characters.

All data is synthetic, including the deliberately corrupted text. Values are drawn from low-cardinality pools so that
keys collide and every tie-breaker is exercised.
"""

import hashlib
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from earshot.schemas import LANDING
from earshot.sources.dataset import INPUT_SCHEMAS
from tests.support import create_arrow_table, at

TABLE_SCHEMAS = {**INPUT_SCHEMAS, **LANDING}


def keyword_hash(keyword: str) -> str:
    return hashlib.sha256(keyword.encode()).hexdigest()[:8]


def product(name, keywords, tier="basic") -> dict:
    return {"product_name": name, "product_keywords": keywords, "tracking_tier": tier}


CATALOG = [
    (
        3,
        "Quorvane Labs",
        [
            product("Zelphi Phone", ["Zelphi", "zelphi pro", "ZELPHI"], "premium"),
            product(" zelphi\u00a0BUDS", ["zelphi pro", "", None, "é"], "standard"),
            product("Zelphi\tphone", ["velk"]),
            None,
        ],
    ),
    (
        1,
        "Ölven\u3000Küche=1%",
        [product("Зорвик #2", ["Зорвик", "c++", " q", "100%_"], "premium")],
    ),
    (
        2,
        "007",
        [
            product("1e5", ["velk", "ab", "aba"]),
            product("gilded", ["zelphi"], "Premium"),
        ],
    ),
    (4, None, [product("stray", ["stray"])]),
    (5, " ", None),
    (
        6,
        "ossiqen",
        [
            product(" ", ["nameless"]),
            product("Pell Lamp", None, None),
            product("pell lamp", []),
        ],
    ),
    (0, "Tarnwyck", []),
    (7, "quorvane labs", [product("zelphi phone", ["zelphi"], "")]),
]

LEXICON = [
    *(
        (word, "word", valence)
        for word, valence in {
            "good": 1.7,
            "bad": -1.9,
            "meh": -0.2,
            "naïve": -0.7,
        }.items()
    ),
    ("👍", "word", 1.5),
    ("blank", "word", None),
    ("very", "booster", None),
    ("barely", "dampener", 2.0),
    ("not", "negator", None),
    ("isn't", "negator", None),
]

WORDS = """good GOOD Good! bad BAD, meh MEH naïve NAÏVE 👍 blank very VERY barely not isn't but BUT, - !!! the 42
           Zelphi zelphi pro TravelKit ЗОРВИК c++ ababa é É q 100%_ CRÈMOVAX zorvik+ (mini)""".split()
TEXTS = [
    *(
        None,
        "",
        " ",
        "\u00a0\u3000",
        "Unknown",
        "unknown",
        '""',
        '"',
        "\\",
        '\\"',
        "a,b",
        "null",
        "\\N",
        "#x",
    ),
    *(
        "line\r\nbreak\r",
        "\n",
        " padded\t",
        "nul\x00byte",
        "\ufeffmark",
        "\uffee",
        "😀",
        "a\u2028b\x85good",
    ),
]
VALID_TIMESTAMPS = [
    *(
        "2025-03-10T10:00:00Z",
        "2025-03-10T10:00:00",
        "2025-03-10T15:30:00+05:30",
        "2025-03-16T23:30:00-05:00",
    ),
    *(
        "2025-03-09T02:30:00.5",
        "2025-03-18T00:00:00.123456789Z",
        "1969-12-31T23:59:59.9Z",
        "1500-01-01T00:00:00Z",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "Unknown",
        "not-a-date",
        "2025",
        "2025-03-10",
        "2025-03-10 10:00:00",
        "2025-02-30T00:00:00Z",
    ),
    *(
        "2025-03-10T24:00:00Z",
        "2025-03-10T10:00:60Z",
        "2025-03-10T10:00:00Z\n",
        "2025-03-10T10:00:00.1234567890Z",
    ),
]
HASHES = [
    *map(keyword_hash, ("zelphi", "zelphi", "zelphi pro", "velk", "зорвик", "stray")),
    "00123456",
    "1e500000",
]
IDS = [None, "", "a", "A", "_b", "-c", "d/e", "é", "+12", "9223372036854775808", " 7"]
NAMES = [None, "", "ann", "Ann", "bob", "Unknown", "newsbot.social.example"]
ROOT_POST_IDS = [f"post:{number}" for number in range(6)]
COUNTS = [None, 0, 0, 1, 5, 100, -1, 3_000_000_000]
FETCH_TIMES = [
    at(f"2025-03-{day:02}") + timedelta(microseconds=offset)
    for day in (3, 10, 14, 17, 19, 22)
    for offset in (-1, 0)
]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def text(self) -> str | None:
        if self.random.random() < 0.3:
            return self.pick(TEXTS)
        return self.pick([" ", " ", "\u00a0", "\n"]).join(
            self.some(lambda: self.pick(WORDS), 9)
        )

    def time(self) -> str | None:
        return self.pick(
            VALID_TIMESTAMPS if self.random.random() < 0.7 else INVALID_TIMESTAMPS
        )

    def value(self, column: str, data_type: str):
        if data_type == "bigint":
            return self.pick(COUNTS)
        if column in ("created_at", "published_at"):
            return self.time()
        if column in ("text", "title", "description", "captions", "comment_text"):
            return self.text()
        pools = {"query_hash": HASHES, "fetched_at": FETCH_TIMES}
        return self.pick(
            IDS
            if column in ("uri", "post_uri", "video_id", "thread_id")
            else pools.get(column, NAMES)
        )

    def landing(self, table: str) -> list[dict]:
        """Generate random landing rows, plus near-duplicates that differ in at most one column."""
        columns = list(LANDING[table].items())
        rows = [
            {name: self.value(name, data_type) for name, data_type in columns}
            for _ in range(120)
        ]
        for _ in range(200):
            name, data_type = self.pick(columns)
            rows.append({**self.pick(rows), name: self.value(name, data_type)})
        return rows

    def thinned(self, value):
        if isinstance(value, dict):
            return {
                key: self.thinned(item)
                for key, item in value.items()
                if self.random.random() < 0.93
            }
        if isinstance(value, list):
            return [
                self.thinned(item) if self.random.random() < 0.95 else None
                for item in value
            ]
        return value

    def json(self, document: dict) -> str | None:
        text = json.dumps(
            self.thinned(document),
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        )
        if self.random.random() < 0.85:
            return text
        truncated = text[: self.random.randrange(len(text))]
        return self.pick(
            [
                None,
                "",
                "ping",
                "null",
                truncated,
                text[:-1],
                f"{text} x",
                text + text,
                f"[{text}]",
                f"{text}}}",
            ]
        )

    def item(self, endpoint: str) -> dict:
        pick = self.pick
        profile = {
            "did": pick(NAMES),
            "handle": pick(NAMES),
            "display_name": pick(NAMES),
            "displayName": pick(NAMES),
        }
        timestamps = {"created_at": self.time(), "createdAt": self.time()}
        if endpoint == "bluesky_search":
            counter_fields = "like_count likeCount repost_count repostCount replyCount quote_count".split()
            counters = {name: pick(COUNTS) for name in counter_fields}
            return {
                "uri": pick(IDS),
                "record": {"text": self.text(), **timestamps},
                "author": profile,
                **counters,
            }
        if endpoint == "bluesky_likes":
            return {"actor": profile, **timestamps}
        if endpoint == "twitter_search":
            metrics = {
                name: pick(COUNTS)
                for name in ("retweet_count", "reply_count", "like_count")
            }
            return {
                "id": pick(IDS),
                "text": self.text(),
                "created_at": self.time(),
                "public_metrics": metrics,
            }
        if endpoint == "youtube_stats":
            raw_counts = [
                None,
                "",
                "7",
                "007",
                "n/a",
                "-1",
                "1\n",
                "9" * 18,
                "9" * 19,
                "٣",
            ]
            statistics = {
                name: pick(raw_counts)
                for name in ("viewCount", "likeCount", "commentCount")
            }
            details = {
                "duration": pick(["PT1M", None]),
                "definition": pick(["hd", "sd"]),
            }
            return {
                "id": pick(IDS[:7]),
                "statistics": statistics,
                "contentDetails": details,
            }
        if endpoint == "youtube_comments":
            comment = {
                "authorDisplayName": pick(NAMES),
                "authorChannelId": {"value": pick(NAMES)},
            }
            comment |= {
                "textDisplay": self.text(),
                "likeCount": pick(COUNTS),
                "publishedAt": self.time(),
            }
            return {
                "id": pick(IDS),
                "snippet": {
                    "totalReplyCount": pick(COUNTS),
                    "topLevelComment": {"snippet": comment},
                },
            }
        snippet = {
            "title": self.text(),
            "description": self.text(),
            "channelTitle": pick(NAMES),
        }
        snippet |= {
            "publishedAt": self.time(),
            "tags": self.some(lambda: pick(NAMES), 3),
        }
        return {
            "id": {"videoId": pick(IDS)},
            "snippet": {**snippet, "thumbnails": {"high": {"url": pick(NAMES)}}},
        }

    def api_page(self, index: int) -> tuple:
        array_fields = {
            "bluesky_search": "posts",
            "bluesky_likes": "likes",
            "twitter_search": "data",
        }
        youtube_endpoints = [
            f"youtube_{kind}"
            for kind in ("search", "poll", "poll", "stats", "comments")
        ]
        endpoint = self.pick([*array_fields, *youtube_endpoints])
        body = self.json(
            {
                array_fields.get(endpoint, "items"): self.some(
                    lambda: self.item(endpoint), 4
                ),
                "extra": [{}],
            }
        )
        return (
            index - 5,
            endpoint,
            self.pick(HASHES),
            self.pick(IDS),
            body,
            self.pick(FETCH_TIMES),
        )

    def message(self, index: int) -> tuple:
        pick, query_hash = self.pick, self.pick(HASHES)
        topic = pick(
            ["firehose"] * 6
            + [f"bluesky-{query_hash}", f"youtube-{query_hash}"] * 2
            + [
                f"trusted-bluesky-{query_hash}",
                f"trusted-youtube-{query_hash}-posts",
                "trusted-x",
                f"bluesky-{query_hash}-parsed",
            ]
        )
        if topic.startswith("youtube"):
            event = {
                "videoId": pick(IDS),
                "title": self.text(),
                "publishedAt": self.time(),
                "captions": self.text(),
            }
            event["statistics"] = {"viewCount": pick(COUNTS)}
        elif topic.startswith("trusted"):
            meta = {
                "product_id": pick(NAMES),
                "query_hash": pick(["", query_hash]),
                "type": pick(["", "posts", "Posts"]),
            }
            event = {
                "uri": pick(IDS),
                "text": self.text(),
                "created_at": 1.5,
                "_meta": meta,
            }
        else:
            collection = pick(
                [
                    "feed.post",
                    "feed.post",
                    "feed.like",
                    "feed.like",
                    "feed.repost",
                    "graph.follow",
                ]
            )
            subject = (
                "someone"
                if collection == "graph.follow"
                else {"uri": pick(["a", "a", "a", "b", ""])}
            )
            commit = {
                "operation": pick(["create"] * 9 + ["delete"]),
                "collection": f"app.bsky.{collection}",
            }
            commit |= {
                "rkey": pick(IDS),
                "record": {
                    "subject": subject,
                    "createdAt": self.time(),
                    "text": self.text(),
                },
            }
            event = {
                "did": pick(NAMES),
                "kind": pick(["commit"] * 9 + ["account"]),
                "commit": commit,
            }
        msg_time = at("2025-03-23T10:00:00") + timedelta(
            hours=pick([0, 1, 1, 2, 4]), microseconds=pick([-1, 0, 0, 10**9])
        )
        return (
            topic,
            index % 3,
            3_000_000_000 + index // 3,
            None,
            self.json(event),
            msg_time,
        )

    def post(self, index: int) -> dict:
        pick = self.pick
        links = [
            None,
            "shop.example",
            "HTTP://Shop.Example:80",
            "x://a.shop.example/",
            "https://news.example/launch",
        ]
        parent_uri = pick(
            [
                None,
                "",
                "gone",
                f"post:{index}",
                *(f"post:{pick(range(150))}" for _ in range(9)),
            ]
        )
        return {
            "uri": f"post:{index}",
            "text": self.text(),
            "created_at": pick(
                [
                    None,
                    *FETCH_TIMES,
                    at("2025-03-23T21:00:00"),
                    at("2025-03-23T22:00:00"),
                ]
            ),
            "likes": pick(COUNTS),
            "author": pick(NAMES),
            "langs": pick([None, [], ["en", None], ["EN"], ["de", "en"]]),
            "tags": pick(
                [
                    None,
                    self.some(
                        lambda: pick(
                            [None, "", "review", "Review", "unboxing", " review"]
                        ),
                        4,
                    ),
                ]
            ),
            "mentions": pick([None, ["helpdesk.social.example"] * 2, [None]]),
            "links": pick([None, self.some(lambda: pick(links), 3)]),
            "parent_uri": (
                f"post:{index - 1}"
                if index > 150
                else None if index == 150 else parent_uri
            ),
            "conversation_id": (
                pick([None, "gone", *ROOT_POST_IDS])
                if index >= len(ROOT_POST_IDS)
                else ROOT_POST_IDS[index]
            ),
            "reply_to_author": pick(NAMES),
            "reviewed_label": pick(
                [None, "positive", "neutral", "negative", "Positive"]
            ),
        }

    def download(self, index: int) -> tuple:
        safe_names = [
            "a.mp4",
            "A.MP4",
            "_b.jpg",
            "-c.mp3",
            "retry/a.mp4",
            "x/_y/z.bin",
            "d.draft-1",
            "_SUCCESS.crc",
        ]
        unsafe_names = [
            ".jpg",
            "../a.mp4",
            "/a.mp4",
            "a b.mp4",
            "a",
            "é.jpg",
            "a.mp4\n",
            "a.b.c",
            "n" * 197 + ".mp4",
        ]
        content = self.pick(
            [None, b"", self.random.randbytes(self.pick([1, 500, 1152, 1536]))]
        )
        media_type = self.pick(["videos", "thumbnails", "audios", "Videos"])
        query_hash = self.pick([*HASHES, "../../.."])
        return (
            index,
            query_hash,
            media_type,
            self.pick(safe_names * 3 + unsafe_names),
            content,
            self.pick(FETCH_TIMES[:2]),
        )

    def caption_track(self) -> tuple:
        language_codes = [None, "a.en", "en", "en-GB", "EN", " en", "a.en-US", "de"]
        return (
            self.pick(IDS[1:]),
            self.pick([0, 1]),
            self.pick(language_codes),
            self.text(),
        )

    def captioned_video(self, index: int) -> dict:
        timings = [
            "00:00:01,000 --> 00:00:02,500",
            "99:99:99,999 --> 00:00:00,000",
            "0:00:01,000 --> 0:00:02,000",
        ]
        lines = self.some(
            lambda: self.pick(
                [*timings, "7", "", *[self.text() or f"{timings[0]} "] * 4]
            ),
            20,
        )
        captions = "".join(
            line + self.pick(["\n", "\n", "\r\n", "\r", ""]) for line in lines
        )
        video = {
            "video_id": f"captioned{index}",
            "published_at": VALID_TIMESTAMPS[0],
            "captions": captions,
        }
        return {**video, "query_hash": self.pick(HASHES), "fetched_at": FETCH_TIMES[0]}

    def later_download(self, index: int) -> tuple:
        return (
            *self.download(index)[:-1],
            at("2025-03-23") - timedelta(days=self.pick([0, 0, 1])),
        )

    def tables(self) -> dict[str, list]:
        tables = {
            "companies": CATALOG,
            "sentiment_lexicon": LEXICON,
            **{table: self.landing(table) for table in LANDING},
            "api_pages": [self.api_page(index) for index in range(400)],
            "caption_tracks": [self.caption_track() for _ in range(60)],
            "media_blobs": [self.download(index) for index in range(300)],
            "topic_records": [self.message(index) for index in range(1500)],
            "post_archive": [self.post(index) for index in range(190)],
        }
        tables["youtube_videos"] += map(self.captioned_video, range(40))
        tables["media_blobs"] += map(self.later_download, range(300, 450))
        return tables


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each input table to a Parquet file in `data_dir`. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

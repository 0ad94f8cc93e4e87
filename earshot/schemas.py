"""Table schemas, declared as ordered ``name: type`` mappings."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]


def to_ddl(columns: ColumnTypes) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


PRODUCT_KEY = ("company_id", "product_id")
PRODUCT_POST_KEY = (*PRODUCT_KEY, "source", "uri")

CATALOG = {
    "entry_no": "bigint",
    "company_id": "string",
    "products": "array<struct<product_name: string, product_keywords: array<string>, tracking_tier: string>>",
}

LEXICON = {"token": "string", "kind": "string", "valence": "double"}

API_PAGES = {
    "page_id": "bigint",
    **_columns_of_type("string", "endpoint", "query_hash", "parent_id", "body"),
    "fetched_at": "timestamp",
}

CAPTION_TRACKS = {
    "video_id": "string",
    "track_no": "int",
    "code": "string",
    "srt": "string",
}

MEDIA_BLOBS = {
    "download_id": "bigint",
    **_columns_of_type("string", "query_hash", "kind", "file_name"),
    "content": "binary",
    "fetched_at": "timestamp",
}

TOPIC_RECORDS = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    **_columns_of_type("string", "msg_key", "msg_value"),
    "msg_time": "timestamp",
}

POST_ARCHIVE = {
    **_columns_of_type("string", "uri", "text"),
    "created_at": "timestamp",
    "likes": "bigint",
    "author": "string",
    **_columns_of_type("array<string>", "langs", "tags", "mentions", "links"),
    **_columns_of_type(
        "string", "parent_uri", "conversation_id", "reply_to_author", "reviewed_label"
    ),
}

# Raw record schemas as delivered by each social network. Timestamps remain strings until the cleaning step.
RECORDS = {
    "bluesky_posts": {
        **_columns_of_type(
            "string",
            "uri",
            "text",
            "created_at",
            "author_did",
            "author_handle",
            "author_display_name",
        ),
        **_columns_of_type(
            "bigint", "like_count", "repost_count", "reply_count", "quote_count"
        ),
    },
    "bluesky_likes": _columns_of_type(
        "string",
        "post_uri",
        "actor_did",
        "actor_handle",
        "actor_display_name",
        "created_at",
    ),
    "twitter_posts": {
        **_columns_of_type("string", "uri", "text", "created_at"),
        **_columns_of_type("bigint", "like_count", "reply_count", "repost_count"),
    },
    "youtube_videos": {
        **_columns_of_type(
            "string",
            "video_id",
            "title",
            "description",
            "url",
            "channel",
            "published_at",
            "tags",
            "thumbnail",
        ),
        **_columns_of_type("bigint", "view_count", "like_count", "comment_count"),
        **_columns_of_type("string", "duration", "definition", "captions"),
    },
    "youtube_comments": {
        **_columns_of_type(
            "string",
            "thread_id",
            "video_id",
            "channel_name",
            "channel_id",
            "comment_text",
        ),
        **_columns_of_type("bigint", "likes", "replies"),
        "published_at": "string",
    },
}

LANDING = {
    name: {**fields, "query_hash": "string", "fetched_at": "timestamp"}
    for name, fields in RECORDS.items()
}

_POST_CONTENT = {
    **_columns_of_type("string", "source", "uri"),
    "created_at": "timestamp",
    **_columns_of_type("string", "author_uri", "title", "description", "text"),
}
_POST_COUNTERS = _columns_of_type(
    "bigint", "views", "shares", "likes", "dislikes", "reposts", "replies", "quotes"
)

UNIFIED_POST = {"query_hash": "string", **_POST_CONTENT, **_POST_COUNTERS}

EXPLOITATION = {
    **_columns_of_type("string", *PRODUCT_KEY),
    "extraction_id": "timestamp",
    **_POST_CONTENT,
    **_columns_of_type(
        "array<string>", "video_attachments", "image_attachments", "audio_attachments"
    ),
    **_POST_COUNTERS,
}

WAREHOUSE = {
    **EXPLOITATION,
    **_columns_of_type(
        "string",
        "text_sentiment",
        "title_sentiment",
        "description_sentiment",
        "sentiment",
    ),
    "transaction_timestamp": "timestamp",
}

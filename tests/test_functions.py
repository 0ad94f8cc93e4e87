import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from earshot.functions import files, text, times
from earshot.functions.payloads import parse_json_object, to_object
from earshot.functions.sentiment import label_of, overall_sentiment, sentiment_score
from earshot.functions.templates import render_template, template_pattern
from tests.support import at, create_df, collect_rows


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_df(
            spark, {"id": "int", "value": data_type}, list(enumerate(values))
        )
        return [result for _, result in collect_rows(df, "id", column_fn(col("value")))]

    return apply


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_outputs(column_fn, expected, data_type="string"):
        assert dict(zip(expected, evaluate(column_fn, expected, data_type))) == expected

    return assert_outputs


def test_query_hash(check):
    check(
        text.query_hash,
        {"abc": "ba7816bf", "": "e3b0c442", "é": "4a99557e", None: None},
    )


def test_slugify_handles_unicode_whitespace(check):
    slugs = {
        " Pell \t Lamp\n": "pell_lamp",
        "Ö\u3000Küche\u00a0": "ö_küche",
        " ": "",
        "_a_": "_a_",
        None: None,
    }
    check(text.slugify, slugs)


def test_is_blank_and_is_filled(check):
    check(
        text.is_blank,
        {
            None: True,
            "": True,
            " \u00a0\x85\n": True,
            "\u200b": False,
            "\x1f": False,
            ".": False,
        },
    )
    check(text.is_filled, {None: False, "": False, " ": True})


def test_tokens_keep_inner_punctuation(check):
    check(
        text.tokens,
        {
            '"Top-notch," isn\'t it?! -- 👍.': ["Top-notch", "isn't", "it", "👍"],
            "...": [],
            "«a»": ["«a»"],
        },
    )


def test_link_host(check):
    hosts = {
        "HTTP://Shop.Example:80/x": "shop.example",
        "a://b?c://d": "b",
        "shop.example": None,
        "://": "",
    }
    check(text.link_host, hosts)


def test_parse_iso_accepts_only_complete_valid_timestamps(check):
    invalid = [
        "2025",
        "2025-03-10",
        "2025-03-10 10:00:00",
        "2025-02-30T00:00:00Z",
        " 2025-03-10T10:00:00Z",
    ]
    valid = {
        "2025-03-10T10:00:00": at("2025-03-10T10:00:00"),
        "2025-03-10T10:00:00-05:00": at("2025-03-10T15:00:00"),
        "2025-03-10T10:00:00.123456789Z": at("2025-03-10T10:00:00.123456"),
    }
    check(times.parse_iso, valid | dict.fromkeys([*invalid, "", None]))
    check(
        times.iso_to_epoch,
        {
            "1970-01-01T00:00:01.5Z": 1.5,
            "1970-01-01T00:00:00+01:00": -3600.0,
            "1970": None,
        },
    )


def test_calendar_functions_work_in_utc(check):
    sunday_night = at("2025-03-16T23:59:59.999999")
    before_1970 = at("1969-12-31T23:59:59.5")
    check(
        times.format_iso,
        {at("2025-03-09T02:30:00"): "2025-03-09T02:30:00.000000Z", None: None},
        "timestamp",
    )
    check(
        times.utc_date,
        {sunday_night: date(2025, 3, 16), before_1970: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        times.week_start,
        {sunday_night: date(2025, 3, 10), at("2025-03-17"): date(2025, 3, 17)},
        "timestamp",
    )
    check(
        lambda timestamp: times.period_start(timestamp, times.HOUR),
        {before_1970: -3600},
        "timestamp",
    )


def test_human_size_rounds_half_to_even(check):
    sizes = {
        0: "0B",
        1: "1.0 B",
        1023: "1023.0 B",
        1024: "1.0 KB",
        1152: "1.12 KB",
        1408: "1.38 KB",
        1536: "1.5 KB",
    }
    check(
        files.human_size,
        sizes
        | {2**20 - 1: "1024.0 KB", 2**30: "1.0 GB", 2**50: "1024.0 TB", None: None},
        "bigint",
    )


def test_base_name_extension_and_mime_type(check):
    check(files.base_name, {"a/b.c/d.MP4": "d.MP4", "d": "d"})
    check(files.extension, {"a/d.tar.GZ": "gz", "a.b/d": ""})
    check(
        files.mime_type,
        {
            "a/d.MP4": "video/mp4",
            "d.jpg": "image/jpeg",
            "d.mp3": "audio/mpeg",
            "d.x": "unknown",
        },
    )


def test_templates_substitute_placeholders_literally_and_use_defaults(check):
    rendered = {"{zone}$1": "raw/{zone}$1-{zone}$1", None: "raw/none-"}
    check(
        lambda name: render_template("{zone|raw}/{name|none}-{name|}", name=name),
        rendered,
    )
    check(
        lambda topic: text.is_full_match(topic, template_pattern("a.b-{x|1}-c")),
        {"a.b-7-c": True, "axb-7-c": False},
    )


def test_placeholder_requires_value_or_default(spark):
    with pytest.raises(ValueError, match="'product'"):
        render_template("{company}-{product}", company=lit("a"))


def test_sentiment_labels_and_scores(check):
    labels = {
        0.05: "positive",
        0.0499: "neutral",
        -0.0499: "neutral",
        -0.05: "negative",
        None: "unknown",
    }
    check(label_of, labels, "double")
    check(
        sentiment_score,
        {"positive": 1, "neutral": 0, "negative": -1, "unknown": None, None: None},
    )
    check(
        lambda title: overall_sentiment(title, lit("negative")),
        {"neutral": "neutral", "unknown": "negative"},
    )


def test_parse_json_object_requires_single_complete_object(check):
    # Synthetic, deliberately malformed JSON.
    invalid = (
        None,
        "",
        "null",
        "7",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '[{"a":1}]',
        "{'a':1}",
    )
    invalid += (
        '{"a":1}],"z":[1',
        '{"a":1}],"ended":true} junk',
        '{"a":1}]} junk',
        '1,1],"items":[{"a":1}',
    )
    valid = {
        ' {"a":1}\n': 1,
        '{"nested":"other type","a":2}': 2,
        '{"a":3,"extra":[{}]}': 3,
    }
    check(
        lambda body: parse_json_object(body, "nested: struct<b: string>, a: int")["a"],
        valid | dict.fromkeys(invalid),
    )


# Each mutation is (start offset, number of characters to delete, text to insert).
JSON_MUTATIONS = st.tuples(
    st.integers(0, 70), st.integers(0, 2), st.text('{}[]",:x ', max_size=2)
)


@given(st.lists(JSON_MUTATIONS, min_size=200, max_size=200))
def test_mutated_json_validity_matches_python_parser(evaluate, mutations):
    valid_json = (
        '{"a":"x","items":[{"id":{"v":"1"},"t":["p"]},{"id":null}],"z":{"k":[true]}}'
    )
    bodies = [
        valid_json[:start] + insertion + valid_json[start + length :]
        for start, length, insertion in mutations
    ]

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    schema = "a: string, items: array<struct<id: struct<v: string>, t: array<string>>>"
    actual = evaluate(lambda body: parse_json_object(body, schema).isNotNull(), bodies)
    assert dict(zip(bodies, actual)) == {body: is_json_object(body) for body in bodies}


def test_json_output_keeps_nulls_and_microseconds(check):
    encoded = {
        None: '{"value":null}',
        at("2025-03-09T02:30:00.000001"): '{"value":"2025-03-09T02:30:00.000001Z"}',
    }
    check(to_object, encoded, "timestamp")

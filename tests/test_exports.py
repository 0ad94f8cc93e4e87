import csv
import json
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, floor, lit, repeat

from earshot.operators.cleaning import RULES
from earshot.operators.governance import Contract, conform_to_contract
from earshot.plans import exports
from earshot.sources import documents
from earshot.sources.csv import read_csv, write_csv
from tests.odd_tables import keyword_hash
from tests.support import (
    assert_same_rows,
    at,
    fail_first_task_attempt,
    create_df,
    collect_rows,
)

TEXTS_SCHEMA = {"id": "int", "first": "string", "last": "string"}

# Synthetic strings that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = st.none() | st.text('ab,"\\\r\n\t #\x00\ufeffé😀', max_size=6)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), EDGE_CASE_STRINGS, EDGE_CASE_STRINGS),
        min_size=150,
        max_size=150,
    )
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    csv_dir = str(tmp_path_factory.mktemp("csv"))
    df = create_df(spark, TEXTS_SCHEMA, rows)
    write_csv(df, csv_dir)
    assert_same_rows(read_csv(spark, csv_dir, TEXTS_SCHEMA), df)


def test_csv_export_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    write_csv(create_df(spark, TEXTS_SCHEMA, [(1, "old", "old")]), str(tmp_path))
    write_csv(
        create_df(spark, TEXTS_SCHEMA, [(2, 'say "hi",\nbye', None)]), str(tmp_path)
    )
    rows = [
        row
        for file in tmp_path.glob("*.csv")
        for row in csv.reader(file.open(newline=""))
    ]
    assert rows == [["2", 'say "hi",\nbye', ""]]


def test_csv_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(create_df(spark, TEXTS_SCHEMA, []), str(target))
    assert notes_path.read_text() == "keep me"


def test_video_export_upserts_documents_by_id(spark, tmp_path):
    def export(*videos):
        exports.export_videos(
            create_df(spark, RULES["youtube_videos"].trusted_columns, videos),
            str(tmp_path),
        )

    export(
        {"video_id": "_a", "title": "old"},
        {"video_id": "b", "title": "kept"},
        {"video_id": "../c"},
    )
    export({"video_id": "_a", "title": "né\nw"})
    document = json.loads(
        (tmp_path / keyword_hash("_a")[:2] / "video-_a.json").read_bytes()
    )
    assert document == dict.fromkeys(exports.VIDEO_DOCUMENT_SCHEMA) | {
        "video_id": "_a",
        "title": "né\nw",
    }
    assert collect_rows(
        exports.read_videos(spark, str(tmp_path)), "video_id", "title"
    ) == [("_a", "né\nw"), ("b", "kept")]


def test_comment_export_writes_one_ordered_array_across_batches_and_retries(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    thread_ids = [f"t{index * 7919 % 3001}" for index in range(3000)]
    viral_comments = [
        {
            "video_id": "viral",
            "thread_id": thread_id,
            "published_at": at("2025-03-10") + timedelta(seconds=index),
        }
        for index, thread_id in enumerate(thread_ids)
    ]
    undated_comments = [
        {"video_id": "viral", "thread_id": "undated"},
        {"video_id": "quiet", "thread_id": "only"},
    ]
    comments_df = create_df(
        spark,
        RULES["youtube_comments"].trusted_columns,
        viral_comments + undated_comments,
    )
    assert (
        exports.export_comments(
            fail_first_task_attempt(comments_df), str(tmp_path)
        ).count()
        == 2
    )
    exported_comments = json.loads(
        next(tmp_path.rglob("comments-viral.json")).read_bytes()
    )
    assert [comment["thread_id"] for comment in exported_comments] == [
        *thread_ids,
        "undated",
    ]


@pytest.mark.parametrize("block_bytes", [1, 22, 500])
def test_array_round_trip_preserves_order_across_block_boundaries(
    spark, tmp_path, block_bytes
):
    df = spark.range(60).select(
        "id", repeat(lit("é{"), (col("id") % 5).cast("int")).alias("text")
    )
    documents.write_arrays(
        df, str(tmp_path), concat(col("id") % 2, lit(".json")), ["id"]
    )
    actual_df = documents.read_arrays(
        spark, str(tmp_path), dict(df.dtypes), block_bytes
    )
    assert_same_rows(actual_df, df.withColumn("place", floor(col("id") / 2) + 1))


def test_conform_to_contract_sets_uncastable_values_to_null(spark):
    contract = Contract.from_yaml("""
        table: posts
        columns:
          - {name: number, type: Int}
          - {name: flag, type: bool}
          - {name: list, type: float}
          - {name: absent, type: date}
        """)
    schema = {
        "extra": "int",
        "list": "array<int>",
        "flag": "string",
        "number": "string",
    }
    df = create_df(
        spark,
        schema,
        [(1, [1], "true", "+12"), (2, [], "maybe", " 7"), (3, None, "false", "9" * 19)],
    )
    conformed_df = conform_to_contract(df, contract)
    assert conformed_df.dtypes == [
        ("number", "bigint"),
        ("flag", "boolean"),
        ("list", "double"),
        ("absent", "string"),
    ]
    assert collect_rows(conformed_df) == [
        (None, None, None, None),
        (None, False, None, None),
        (12, True, None, None),
    ]


@pytest.mark.parametrize("text", ["", "- a list", "table: posts"])
def test_rejects_incomplete_contract(text):
    with pytest.raises(ValueError, match="needs a table name"):
        Contract.from_yaml(text)

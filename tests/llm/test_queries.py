"""Test the built-in queries and the pipeline, and run every document operator on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from earshot.llm import queries, queries_sql
from earshot.llm.__main__ import main
from tests.llm.support import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, generate_text, words
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)

QUESTION = generate_text("question", 20)
# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMN_NAMES = "hash count rank row shingle leader recipe length offset place host path _salt _cell _words a.b".split()

PER_DOCUMENT_QUERIES = [
    queries.without_repeats,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.document_languages,
]


def write_input_tables(spark, input_dir, docs) -> str:
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_df(spark, BENCHMARK_SCHEMA, [(0, QUESTION)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    create_df(
        spark, {"doc_id": "bigint", "quality": "int"}, [(1, 0), (4, 1)]
    ).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def run_in_parallel(func, cases) -> list:
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, cases))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    text = generate_text("text", 60)
    rows = [
        (None, text, "en", "a", 1),
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, text, "en", None, None)] * 2,
        (4, text, None, "a", 1),
        (5, "aa earlier text", "en", "a", 1),
        (5, f"pp {QUESTION}", "en", "a", 1),
        (6, generate_text("long", 150_000), "en", "a", 1),
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    return write_input_tables(spark, tmp_path_factory.mktemp("odd_corpus"), docs)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["exact duplicates", "urls"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, statement))


def test_edge_case_rows_produce_one_result_per_document(spark, odd_corpus):
    cases = [queries.packed_documents, queries.benchmark_leaks, *PER_DOCUMENT_QUERIES]
    packed_ids, contaminated_ids, *other_results = run_in_parallel(
        lambda query: collect_values(query(spark, odd_corpus), "doc_id"), cases
    )
    assert [sorted(set(packed_ids)), *other_results] == [
        [1, 2, 3, 4, 5, 6]
    ] * 6 and contaminated_ids == [5]


def test_queries_handle_invalid_utf8(spark, tmp_path):
    # The text is synthetic and deliberately corrupted.
    text = generate_text("broken", 60)
    invalid_utf8_col = lit(text.encode() + b" \xff").cast("string")
    df = spark.range(1).select(
        "id",
        *(invalid_utf8_col.alias(name) for name in ("text", "lang", "source", "role")),
    )
    input_dir = write_input_tables(
        spark, tmp_path, df.withColumnRenamed("id", "doc_id")
    )
    df.selectExpr("id AS conv_id", "id AS turn", "role", "text").write.parquet(
        f"{input_dir}/conversations.parquet"
    )
    results = run_in_parallel(
        lambda query: collect_rows(query(spark, input_dir)),
        [corpus_pipeline.run, *PER_DOCUMENT_QUERIES],
    )
    assert list(map(len, results)) == [1] * 6
    assert collect_values(queries.without_repeats(spark, input_dir), "text") == [
        f"{text} \ufffd"
    ]
    assert (
        collect_values(queries.chat_transcripts(spark, input_dir), "text")[0].count(
            f"{text} \ufffd"
        )
        == 2
    )


def test_filter_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents")
    results = run_in_parallel(
        lambda stage: stage[1](spark, docs, odd_corpus), corpus_pipeline.STAGES[:-1]
    )
    assert all(result.dtypes == docs.dtypes for result in results)
    retained_ids = [collect_values(result, "doc_id") for result in results]
    assert retained_ids == [[3, 4, 5, 6], [1, 3, 5, 6], [1, 3, 5, 6], [1, 2, 3, 4, 6]]


def test_cli_writes_training_sequences(spark, odd_corpus, tmp_path):
    main(
        ["training_sequences", "--data", odd_corpus, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert set(
        collect_values(spark.read.parquet(f"{tmp_path}/out"), explode("doc_ids"))
    ) == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ("'extra'", "[INST]plain[/INST]"),
        (
            "from_json('[{\"type\": \"image\"}]', 'array<struct<type string>>')",
            "[INST][IMAGE][/INST]",
        ),
    ],
    ids=["texts", "typed parts"],
)
def test_cli_writes_chat_transcripts(spark, tmp_path, parts, expected):
    # The conversation turn is synthetic test data.
    turns_df = spark.sql(
        f"SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'plain' AS text, {parts} AS parts"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    main(
        ["chat_transcripts", "--data", str(tmp_path), "--output", f"{tmp_path}/out"],
        spark,
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "conv_id", "text") == [
        (1, expected)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = write_input_tables(
        spark, tmp_path, create_df(spark, DOCUMENTS_SCHEMA, [])
    )
    assert all(
        run_in_parallel(
            lambda query: query(spark, input_dir).isEmpty(),
            [corpus_pipeline.run, *PER_DOCUMENT_QUERIES],
        )
    )


def test_pipeline_filters_bad_documents_and_packs_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(seed, 600) for seed in range(20)]
    bad_texts = [
        "123 456",
        clean_texts[1].replace(" ", "\n"),
        " ".join([*words(2, 599), "edited"]),
        f"{generate_text('before', 300)} {QUESTION} {generate_text('after', 300)}",
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(clean_texts + bad_texts)
    ]
    unknown_language_row = {
        "doc_id": 99,
        "text": generate_text("foreign", 100, "αβγδεζηθ"),
    }
    packed_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark,
            tmp_path,
            create_df(spark, DOCUMENTS_SCHEMA, [*rows, unknown_language_row]),
        ),
    )
    assert collect_rows(packed_df, "doc_id", "piece") == [
        (doc_id, 0) for doc_id in range(20)
    ]

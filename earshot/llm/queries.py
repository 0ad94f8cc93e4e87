"""Queries that run the training-data operators with production settings on a directory of ``<name>.parquet`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, lit, lower, lpad, struct

from earshot.llm import (
    chat,
    decontamination,
    exact_dedup,
    packing,
    quality,
    repeats,
    simhash,
    url_filter,
)
from earshot.llm.language import LanguageProfiles
from earshot.llm.url_filter import ALLOW, BLOCK

TOKENIZER_FILE = "word_bpe_49k.json"

# URL filter rules for the crawled pages, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines and passages removed, along with the removed spans."""
    return repeats.remove_duplicate_spans(read_table(spark, data_dir, "documents"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's position in the packed 4,096-token training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids and source documents of each packed training sequence."""
    pieces = _token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the pieces, replacing their token ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return packing.pack_pieces(
        _token_pieces(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _token_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.tokenize_into_pieces(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training text with a loss mask, using the ``parts`` column if present."""
    turns = read_table(spark, data_dir, "conversations")
    has_parts = dict(turns.dtypes).get("parts", "").startswith("array<struct<")
    return chat.format_conversations(turns, "parts" if has_parts else None)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contaminated documents and the benchmark items each contains."""
    return decontamination.find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels, host="source", path="lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rule_rows = inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    rules = spark.range(0, 1, 1, 1).select(rule_rows).toDF("host", "path", "verdict")
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageProfiles.learn(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. The filtering stages preserve all input columns, including extra
ones, and return one row per ``doc_id``: rows with a null id are dropped, and duplicate ids resolve to the maximum text.
Null text is treated as empty, text is never truncated, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.llm.corpus import without
from earshot.llm.decontamination import find_contamination
from earshot.llm.exact_dedup import find_exact_duplicates
from earshot.llm.language import LanguageProfiles
from earshot.llm.queries import packing_layout, read_table
from earshot.llm.simhash import find_near_duplicates
from earshot.session import build_session
from earshot.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return without(docs, LanguageProfiles.learn(docs).rejects(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, keeping the lowest id."""
    return without(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of SimHash near-duplicates."""
    components = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return without(docs, components.filter(col("doc_id") != col("component_id")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return without(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

"""Run a training-data query: ``python -m earshot.llm exact_duplicate_groups --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from earshot.llm import queries
from earshot.llm.archive_conversion import convert_folder
from earshot.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.document_languages,
        queries.document_quality,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.without_repeats,
        queries.benchmark_leaks,
        queries.packed_documents,
        queries.training_sequences,
        queries.chat_transcripts,
        convert_folder,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    query_help = "\n".join(
        f"{name:26}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "earshot.llm", epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder of tables, each named <table>.parquet, or of ARC files",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    spark = spark or build_session()
    if query is convert_folder:
        convert_folder(spark, args.data, f"{args.output}/archives").write.parquet(
            f"{args.output}/manifest"
        )
    else:
        query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

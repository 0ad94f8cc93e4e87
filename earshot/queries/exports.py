"""Queries that export trusted data. Those that write files read them back and return the result."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import governance
from earshot.operators.cleaning import BODY_COLUMNS, RULES
from earshot.plans import exports
from earshot.queries.inputs import QueryInputs
from earshot.sources.csv import read_csv, write_csv
from earshot.sources.scratch import new_folder

POSTS_CONTRACT = """
table: twitter_posts
columns:
  - {name: text, type: string}
  - {name: predicted_label, type: string}
  - {name: uri, type: INT}
  - {name: like_count, type: float}
  - {name: reply_count, type: bool}
  - {name: repost_count, type: decimal}
  - {name: views, type: int}
"""


def export_video_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each video's metadata as a separate JSON document."""
    output_dir = f"{new_folder(spark, 'export').path}/videos"
    exports.export_videos(
        QueryInputs(spark, data_dir).trusted("youtube_videos", omit=BODY_COLUMNS),
        output_dir,
    )
    return exports.read_videos(spark, output_dir)


def export_comment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each video's comments as one JSON array."""
    output_dir = f"{new_folder(spark, 'export').path}/comments"
    exports.export_comments(
        QueryInputs(spark, data_dir).trusted("youtube_comments"), output_dir
    )
    return exports.read_comments(spark, output_dir).select(
        *("video_id", "thread_id", "place", "channel_name", "channel_id"),
        *("comment_text", "likes", "replies", "published_at"),
    )


def export_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trusted Twitter posts as CSV."""
    output_dir = f"{new_folder(spark, 'export').path}/posts"
    write_csv(QueryInputs(spark, data_dir).trusted("twitter_posts"), output_dir)
    return read_csv(spark, output_dir, RULES["twitter_posts"].trusted_columns)


def conform_to_contract(
    spark: SparkSession, data_dir: str, contract_yaml: str = POSTS_CONTRACT
) -> DataFrame:
    """Return the table named in a data contract, with exactly the contract's columns and types."""
    contract = governance.Contract.from_yaml(contract_yaml)
    return governance.conform_to_contract(
        QueryInputs(spark, data_dir).read(contract.table), contract
    )

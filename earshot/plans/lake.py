"""Data lake layout.

Keywords and products share tables rather than having their own, so one job serves all of them. Partition pruning
means that a query for one product still reads only that product's files.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from earshot.operators.cleaning import RULES
from earshot.schemas import EXPLOITATION, LANDING, PRODUCT_KEY, WAREHOUSE
from earshot.sources.dataset import Dataset
from earshot.sources.jsonl import MAX_FILE_BYTES, jsonl_table
from earshot.sources.tables import Table

KEYWORD_PARTITION_COLUMNS = ("query_hash",)

# Upper estimates of the bytes per JSON line for each record type. Video records include their captions.
RECORD_BYTES = {
    "bluesky_posts": 640,
    "bluesky_likes": 384,
    "twitter_posts": 512,
    "youtube_videos": 8192,
    "youtube_comments": 512,
}


@dataclass(frozen=True)
class Lake:
    """The tables of a data lake. Its landing tables can extend those of an ``earlier`` dataset, which stay in place."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    buffer_file_bytes: int = MAX_FILE_BYTES
    earlier: Dataset | None = None

    def buffer(self, name: str) -> Table:
        """Return the buffer table, which stages collected records for the landing zone."""
        path = f"{self.root}/buffer/{name}"
        return jsonl_table(
            self.spark,
            path,
            LANDING[name],
            KEYWORD_PARTITION_COLUMNS,
            self.buffer_file_bytes,
            RECORD_BYTES[name],
        )

    def landing(self, name: str) -> Table:
        """Return the landing table, which holds the full history of raw records.

        It is unpartitioned because it is read in full. Partitioning each load by keyword would create millions of
        small files.
        """
        path = f"{self.root}/landing/{name}"
        predecessor = self.earlier.landing(name) if self.earlier else None
        return Table(
            self.spark, path, LANDING[name], format=self.format, predecessor=predecessor
        )

    def trusted(self, name: str) -> Table:
        """Return the trusted table, which holds one typed row per keyword and record."""
        return Table(
            self.spark,
            f"{self.root}/trusted/{name}",
            RULES[name].trusted_columns,
            KEYWORD_PARTITION_COLUMNS,
            self.format,
        )

    @property
    def index(self) -> str:
        """The ingestion index folder, which stores the keys of matched posts and videos, and video statistics."""
        return f"{self.root}/index"

    @property
    def exploitation(self) -> Table:
        """The table of per-run snapshots of each product's posts."""
        return Table(
            self.spark, f"{self.root}/snapshots", EXPLOITATION, PRODUCT_KEY, self.format
        )

    @property
    def warehouse(self) -> Table:
        """The table of snapshots enriched with sentiment labels."""
        return Table(
            self.spark, f"{self.root}/warehouse", WAREHOUSE, PRODUCT_KEY, self.format
        )

"""A directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.sources.tables import Table

INPUT_SCHEMAS = {
    "companies": schemas.CATALOG,
    "sentiment_lexicon": schemas.LEXICON,
    "api_pages": schemas.API_PAGES,
    "caption_tracks": schemas.CAPTION_TRACKS,
    "media_blobs": schemas.MEDIA_BLOBS,
    "topic_records": schemas.TOPIC_RECORDS,
    "post_archive": schemas.POST_ARCHIVE,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def landing(self, name: str) -> Table:
        return Table(self.spark, self.path(name), schemas.LANDING[name])

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Only landing tables are optional, as a social network may be unused."""
        if name in schemas.LANDING:
            return self.landing(name).read()
        return self.spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
            self.path(name)
        )

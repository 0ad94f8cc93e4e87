"""Downstream zones derived on demand from a directory's landing tables, for queries that do not persist data."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from earshot.functions.text import is_blank
from earshot.functions.times import timestamp_literal
from earshot.operators import history
from earshot.operators.catalog import build_tracking_plan
from earshot.operators.cleaning import DETAIL_COLUMNS, RULES, clean
from earshot.operators.sentiment import Lexicon, with_overall_sentiment
from earshot.operators.unify import POST_TABLES, normalize_posts, build_product_posts
from earshot.plans.lake import Lake
from earshot.schemas import PRODUCT_KEY
from earshot.sources.dataset import Dataset
from earshot.sources.scratch import new_folder

RUN_TIME = datetime(2025, 3, 24, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2025, 3, 14, tzinfo=UTC)
WATCH_URL = "https://video.example/watch?v="


def create_temp_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_folder(spark, "lake").path)


class QueryInputs(Dataset):
    """Input tables for queries. ``omit`` lists unneeded detail columns, as in ``operators.cleaning.clean``."""

    def catalog(self) -> DataFrame:
        return self.read("companies")

    def plan(self) -> DataFrame:
        return build_tracking_plan(self.catalog())

    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("sentiment_lexicon"))

    def post_tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in POST_TABLES}

    def trusted(
        self, table: str, omit: Collection[str] = (), before: datetime | None = None
    ) -> DataFrame:
        """Build a trusted table from its landing rows, optionally limited to those fetched ``before`` a cutoff."""
        landing_df = self.read(table)
        return clean(
            (
                landing_df.filter(col("fetched_at") < timestamp_literal(before))
                if before
                else landing_df
            ),
            RULES[table],
            omit,
        )

    def normalized(
        self, omit: Collection[str] = (), before: datetime | None = None
    ) -> DataFrame:
        return normalize_posts(
            {table: self.trusted(table, omit, before) for table in POST_TABLES}
        )

    def posts(
        self, omit: Collection[str] = (), before: datetime | None = None
    ) -> DataFrame:
        """Return a single run's snapshot of every product's posts."""
        return build_product_posts(self.normalized(omit, before), self.plan())

    def labelled_posts(self) -> DataFrame:
        """Return every product's posts with their overall sentiment, omitting captions for videos with a title.

        Those captions affect neither sentiment nor deduplication, where they are only the final tiebreaker.
        """
        landing_tables = self.post_tables()
        captions_if_untitled = when(is_blank("title"), col("captions"))
        landing_tables["youtube_videos"] = landing_tables["youtube_videos"].withColumn(
            "captions", captions_if_untitled
        )
        posts = normalize_posts(
            {table: clean(df, RULES[table]) for table, df in landing_tables.items()}
        )
        return with_overall_sentiment(
            build_product_posts(posts, self.plan()), self.lexicon()
        )

    def daily_history(
        self, group_by: Sequence[str] = (), counters: Sequence[str] = ()
    ) -> DataFrame:
        """Rebuild each product's past daily snapshots, aggregated by ``group_by`` into ``counters`` and a weight.

        Text is retained only when grouping by ``sentiment``. Likes are recounted only when sentiment or counters are requested.
        """
        landing_tables = self.post_tables()
        if "sentiment" in group_by:
            spans = with_overall_sentiment(
                history.build_post_history(landing_tables, self.plan()), self.lexicon()
            )
        elif counters:
            spans = history.build_post_history(
                landing_tables, self.plan(), omit=DETAIL_COLUMNS
            )
        else:
            spans = history.build_post_lifetimes(landing_tables, self.plan())
        return history.explode_spans_by_run(
            history.aggregate_spans(spans, [*PRODUCT_KEY, *group_by], counters),
            history.get_run_times(landing_tables),
        )

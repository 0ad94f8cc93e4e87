"""Shared CLI options, and helpers that resolve them to tables and topics."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.operators.catalog import (
    NETWORKS,
    ROUTES,
    TIERS,
    Route,
    Tier,
    build_tracking_plan,
)
from earshot.operators.cleaning import RULES
from earshot.operators.schedules import LOOKBACK_HOURS
from earshot.operators.sentiment import Lexicon
from earshot.plans.lake import KEYWORD_PARTITION_COLUMNS, Lake
from earshot.sources.catalog_file import read_catalog
from earshot.sources.dataset import Dataset
from earshot.sources.lexicons import read_lexicon, build_default_lexicon
from earshot.sources.tables import Table
from earshot.streaming.runs import STARTING_OFFSETS, StreamRun
from earshot.streaming.topics import ConsoleTopics, FileTopics, KafkaTopics

KAFKA_SCHEME = "kafka://"
BY_TIER = "tier"

OPTIONS = {
    "--archive": {"help": "the table of searchable posts"},
    "--author": {"help": "only posts by this handle"},
    "--buffer": {"help": "a folder of JSON Lines files"},
    "--catalog": {"help": "the tracking catalog: a .json file or a Parquet table"},
    "--checkpoint": {"help": "a shared folder for this stream's progress"},
    "--company": {"help": "a company's id"},
    "--contract": {"help": "a governance contract in YAML"},
    "--cursor": {"help": "go on after the page that gave this next_cursor"},
    "--data": {"help": "a folder of collected tables, each named <table>.parquet"},
    "--domain": {"help": "only posts that link to this host"},
    "--exploitation": {"help": "the table of product snapshots"},
    "--first-date": {"type": date.fromisoformat, "help": "the first load date to show"},
    "--first-run": {
        "type": datetime.fromisoformat,
        "help": "catch up all runs from this time to --run-time",
    },
    "--format": {"default": "parquet", "help": "the file format of the zone tables"},
    "--incremental": {
        "action": "store_true",
        "help": "merge new loads instead of cleaning all of landing",
    },
    "--interval": {
        "help": "such as '10 seconds'; without it, the stream ends when it has caught up"
    },
    "--lake": {"help": "the lake's root folder"},
    "--landing": {"help": "a landing table"},
    "--language": {"help": "only posts in this language"},
    "--last-date": {"type": date.fromisoformat, "help": "the last load date to show"},
    "--lexicon": {
        "help": "a Parquet table or a .txt word list; without it, a small English one is used"
    },
    "--limit": {"type": int, "help": "the posts on a page"},
    "--lookback": {
        "choices": [BY_TIER, *LOOKBACK_HOURS],
        "help": "only the responses fetched in this span before the run, or in the span of each product's tier",
    },
    "--mention": {"help": "only posts that mention this handle"},
    "--networks": {
        "nargs": "+",
        "choices": NETWORKS,
        "default": NETWORKS,
        "help": "all if not given",
    },
    "--output": {"help": "a folder for the result"},
    "--prefix": {"default": "", "help": "only files whose path starts with this"},
    "--product": {"help": "a product's id"},
    "--query-hashes": {"nargs": "+", "help": "only these keywords"},
    "--requests": {"help": "a JSON Lines file with one search request per line"},
    "--rescore-all": {
        "action": "store_true",
        "help": "score all snapshots again, not just the new ones",
    },
    "--routes": {
        "help": "a YAML file with each handler's in_topic and out_topic, instead of the built-in ones"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "now if not given; repeat it to resume a stopped run",
    },
    "--schema-of": {
        "choices": list(RULES),
        "help": "the record type; without it, the schema is inferred",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "the query's parameters, in YAML",
    },
    "--since": {"help": "the first date or time of the posts"},
    "--sink": {
        "help": f"topics to publish to: a folder, {KAFKA_SCHEME}host:port or console"
    },
    "--sort": {"help": "latest, the default, or top"},
    "--source": {
        "help": f"where to read from: a folder or, for topics, {KAFKA_SCHEME}host:port"
    },
    "--start": {"choices": STARTING_OFFSETS, "default": STARTING_OFFSETS[0]},
    "--tags": {"nargs": "+", "help": "only posts with all these tags"},
    "--target": {"help": "a folder to write to"},
    "--target-mib": {"type": int, "default": 128, "help": "the size of a merged file"},
    "--term": {"help": "only posts that contain this, in any case"},
    "--tiers": {
        "help": "a YAML file with each tier's schedule and networks, instead of the built-in ones"
    },
    "--trusted": {"help": "a trusted table"},
    "--until": {"help": "the date or time before which the posts end"},
    "--url": {"help": "only posts with this link"},
    "--warehouse": {"help": "the sentiment warehouse"},
}


def _load_settings(path: str, config_class: type) -> dict:
    return {
        name: config_class(**fields)
        for name, fields in yaml.safe_load(Path(path).read_text()).items()
    }


class Call:
    """Holds a command's parsed arguments and resolves them to tables, topics and configuration."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark, self.args = spark, args
        self.run_time = getattr(args, "run_time", None) or datetime.now(UTC)

    def catalog(self) -> DataFrame:
        if self.args.catalog.endswith(".json"):
            return read_catalog(self.spark, self.args.catalog)
        return self.spark.read.schema(schemas.to_ddl(schemas.CATALOG)).parquet(
            self.args.catalog
        )

    def tiers(self) -> Mapping[str, Tier]:
        return _load_settings(self.args.tiers, Tier) if self.args.tiers else TIERS

    def routes(self) -> Mapping[str, Route]:
        return _load_settings(self.args.routes, Route) if self.args.routes else ROUTES

    def plan(self) -> DataFrame:
        return build_tracking_plan(self.catalog(), self.tiers())

    def lexicon(self) -> Lexicon:
        path = self.args.lexicon
        return Lexicon(
            read_lexicon(self.spark, path)
            if path
            else build_default_lexicon(self.spark)
        )

    def data(self) -> Dataset:
        return Dataset(self.spark, self.args.data)

    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake, self.args.format)

    def table(
        self,
        path: str,
        columns: schemas.ColumnTypes | None,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        return Table(self.spark, path, columns, partition_by, self.args.format)

    def landing(self) -> Table:
        return self.table(self.args.landing, schemas.LANDING[self.args.table])

    def trusted(self) -> Table:
        return self.table(
            self.args.trusted,
            RULES[self.args.table].trusted_columns,
            KEYWORD_PARTITION_COLUMNS,
        )

    def source(self) -> FileTopics | KafkaTopics:
        return self._topics(self.args.source)

    def sink(self) -> FileTopics | KafkaTopics | ConsoleTopics:
        return (
            ConsoleTopics()
            if self.args.sink == "console"
            else self._topics(self.args.sink)
        )

    def run(self) -> StreamRun:
        return StreamRun(
            self.args.checkpoint,
            self.args.interval,
            getattr(self.args, "start", STARTING_OFFSETS[0]),
        )

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=60)

    def _topics(self, uri: str) -> FileTopics | KafkaTopics:
        if uri.startswith(KAFKA_SCHEME):
            return KafkaTopics(self.spark, uri.removeprefix(KAFKA_SCHEME))
        return FileTopics(self.spark, uri)


@dataclass(frozen=True)
class Command:
    run: Callable[[Call], None]
    required: str
    optional: str
    choices: Mapping[str, Sequence[str]]

    @property
    def name(self) -> str:
        return self.run.__name__.strip("_").replace("_", "-")

    def declare(self, parser: ArgumentParser) -> None:
        for name, choices in self.choices.items():
            parser.add_argument(
                name,
                choices=choices,
                metavar=name,
                help=f"one of: {', '.join(choices)}",
            )
        for flag in f"{self.required} {self.optional}".split():
            parser.add_argument(
                flag, required=flag in self.required.split(), **OPTIONS[flag]
            )


def command(
    required: str, optional: str = "", **choices: Sequence[str]
) -> Callable[[Callable], Command]:
    """Return a decorator that turns a function into a subcommand named after it.

    ``required`` and ``optional`` list flags from ``OPTIONS``. Each entry in ``choices`` adds a positional argument.
    """
    return lambda func: Command(func, required, optional, choices)

"""Topic sources and sinks backed by a Parquet directory, a Kafka cluster or the console.

Incoming messages follow the ``schemas.TOPIC_RECORDS`` schema. Outgoing messages are built by :func:`to_messages`.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.columns import ColumnOrName, as_column
from earshot.functions.text import is_full_match
from earshot.schemas import TOPIC_RECORDS, ColumnTypes, to_ddl
from earshot.sources import storage
from earshot.sources.tables import Table
from earshot.streaming.runs import StreamRun

# Lineage headers that identify a published message's source message, mapped to the columns they are read from.
ORIGIN_COLUMNS = {
    "origin_topic": "topic",
    "origin_partition": "msg_partition",
    "origin_offset": "msg_offset",
}

# A large backlog is split into batches of this size, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 1024**4

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
_ROW_BITS, _TASK_BITS = 33, 20
_LITERAL_PREFIX_PATTERN = re.compile(r"(?:(?:[\w-]|\\\W)(?![?*{]))*")


@dataclass(frozen=True)
class Subscription:
    """Selects topics either by name or by a regular expression that must match the full topic name."""

    topics: str | tuple[str, ...] = ()
    pattern: str | None = None

    def __post_init__(self) -> None:
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("Subscribe either to named topics or to a pattern")

    @property
    def names(self) -> list[str]:
        return [self.topics] if isinstance(self.topics, str) else list(self.topics)

    def condition(self) -> Column:
        if not self.pattern:
            return col("topic").isin(self.names)
        # A regex cannot be pushed down to the scan, but a filter on each alternative's literal prefix can.
        prefixes = [
            re.sub(r"\\(.)", r"\1", _LITERAL_PREFIX_PATTERN.match(branch)[0])
            for branch in self.pattern.split("|")
        ]
        matches = is_full_match("topic", self.pattern)
        if "(?" in self.pattern or not all(prefixes):
            return matches
        return reduce(or_, map(col("topic").startswith, prefixes)) & matches


ALL_TOPICS = Subscription(pattern="(?s).*")


class Source(Protocol):
    def subscribe(self, subscription: Subscription, run: StreamRun) -> DataFrame: ...


class Sink(Protocol):
    def send(self, messages: DataFrame, run: StreamRun, batch_id: int) -> None: ...


def to_messages(
    df: DataFrame,
    topic: ColumnOrName,
    value: ColumnOrName,
    key: ColumnOrName | None = None,
    headers: Mapping[str, str] = ORIGIN_COLUMNS,
) -> DataFrame:
    """Convert rows to outgoing messages. ``headers`` maps each header name to its source column."""
    header_values = array(*(col(column).cast("string") for column in headers.values()))
    return df.select(
        as_column(topic).alias("topic"),
        (lit(None) if key is None else as_column(key)).cast("string").alias("msg_key"),
        as_column(value).alias("msg_value"),
        map_from_arrays(lit(list(headers)), header_values).alias("headers"),
    )


def publish(
    stream: DataFrame,
    sink: Sink,
    run: StreamRun,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Send a stream's messages to their topics.

    Use ``transform_batch`` for final transformations that depend on a changing catalog or may need a full batch plan.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        sink.send(transform_batch(batch) if transform_batch else batch, run, batch_id)

    return run.each_batch(stream, publish_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream, oldest file first."""
    reader = spark.readStream.schema(to_ddl(schema))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if storage.is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        directory, filename = storage.qualify_path(spark, path).rsplit("/", 1)
        return reader.parquet(f"{directory}/{{{filename}}}")
    return reader.options(**_RECURSIVE_LOOKUP_OPTIONS).parquet(path)


@dataclass(frozen=True)
class FileTopics:
    """File-based source and sink that stores all topics in one directory, distinguished by the ``topic`` column.

    Supports concurrent writers and readers. Delivery is exactly-once, provided the file system has atomic directory
    renames (HDFS does, S3 does not). Each publishing checkpoint, up to 2,048 over the directory's lifetime, gets its
    own range of partition numbers, so topic, partition and offset uniquely identify a message.
    """

    spark: SparkSession
    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def subscribe(self, subscription: Subscription, run: StreamRun) -> DataFrame:
        messages = stream_files(
            self.spark, self.path, TOPIC_RECORDS, self.bytes_per_batch
        )
        if run.start == "latest":
            with_file_path = messages.withColumn("file", col("_metadata.file_path"))
            messages = with_file_path.join(
                self._files_at_first_start(run), "file", "left_anti"
            ).drop("file")
        return (
            messages
            if subscription is ALL_TOPICS
            else messages.filter(subscription.condition())
        )

    def send(self, messages: DataFrame, run: StreamRun, batch_id: int) -> None:
        """Write a batch to a hidden staging directory and commit it by renaming. Already committed batches are skipped."""
        batch_name = run.batch_name(self.spark, batch_id)
        if storage.exists(self.spark, f"{self.path}/{batch_name}"):
            return
        row_in_task = monotonically_increasing_id() % (1 << _ROW_BITS)
        metadata_columns = {
            "msg_partition": spark_partition_id()
            + (self._writer_number(run) << _TASK_BITS),
            "msg_offset": row_in_task + (batch_id << _ROW_BITS),
            "msg_time": current_timestamp(),
        }
        sorted_messages = messages.withColumns(metadata_columns).sortWithinPartitions(
            "topic", "msg_offset"
        )
        sorted_messages.write.mode("overwrite").parquet(f"{self.path}/_{batch_name}")
        storage.rename(
            self.spark, f"{self.path}/_{batch_name}", f"{self.path}/{batch_name}"
        )

    def read(self) -> DataFrame:
        """Return all messages published so far, including their ``headers``."""
        schema = {**TOPIC_RECORDS, "headers": "map<string, string>"}
        return Table(
            self.spark, self.path, schema, read_options=_RECURSIVE_LOOKUP_OPTIONS
        ).read()

    def _writer_number(self, run: StreamRun) -> int:
        """Allocate a writer number. Each claim is checked for conflicts after it is written, so no two writers share one."""
        writers_dir = f"{self.path}/_writers"
        identity = run.identity(self.spark)
        while True:
            claims = [
                path.rpartition("/")[2].split("-")
                for path in storage.glob(self.spark, f"{writers_dir}/*")
            ]
            claimed_numbers = [int(number) for number, _ in claims]
            for number, (_, owner) in zip(claimed_numbers, claims):
                if owner == identity and claimed_numbers.count(number) == 1:
                    return number
            next_number = max(claimed_numbers, default=-1) + 1
            if next_number << _TASK_BITS >= 2**31:
                raise ValueError(
                    f"{self.path} has no partition numbers left for another writer"
                )
            storage.create_directory(
                self.spark, f"{writers_dir}/{next_number}-{identity}"
            )

    def _files_at_first_start(self, run: StreamRun) -> DataFrame:
        skipped_files = Table(
            self.spark, f"{run.checkpoint}/skipped", {"file": "string"}
        )
        existing_files = (
            self.spark.read.format("binaryFile")
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .load(self.path)
        )
        skipped_files.append(
            existing_files.select(col("_metadata.file_path").alias("file")),
            "first-start",
        )
        return skipped_files.read()


@dataclass(frozen=True)
class KafkaTopics:
    """Source and sink backed by Spark's Kafka connector. Delivery is at-least-once."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, subscription: Subscription, run: StreamRun
    ) -> dict[str, str]:
        options = {**self._connection(), "startingOffsets": run.start}
        if subscription.pattern:
            return {**options, "subscribePattern": subscription.pattern}
        return {**options, "subscribe": ",".join(subscription.names)}

    def subscribe(self, subscription: Subscription, run: StreamRun) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(subscription, run)
        )
        return from_kafka(reader.load())

    def send(self, messages: DataFrame, run: StreamRun, batch_id: int) -> None:
        to_kafka(messages).write.format("kafka").options(**self._connection()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


class ConsoleTopics:
    """Debugging sink that prints the first rows of each batch instead of publishing them."""

    def send(self, messages: DataFrame, run: StreamRun, batch_id: int) -> None:
        messages.show(truncate=False)


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("msg_time"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return messages.select(
        "topic",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        headers.alias("headers"),
    )

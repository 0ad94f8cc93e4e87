"""JSON documents, one file per key, for non-Spark consumers."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from earshot.functions.columns import ColumnOrName
from earshot.functions.payloads import to_object
from earshot.schemas import ColumnTypes, to_ddl
from earshot.sources import storage
from earshot.sources.files import (
    Checksum,
    Folder,
    for_each_file,
    to_record_batches,
    list_files,
    repartition_files,
    write_files,
)
from earshot.sources.scratch import materialize, new_folder

BLOCK_BYTES = 16 * 1024**2

_SEPARATOR = b",\n"
_SEGMENT_SCHEMA = (
    "path string, slice bigint, batch bigint, spool string, start bigint, length bigint"
)


def document_path(kind: str, key: ColumnOrName) -> Column:
    """Build ``<shard>/<kind>-<key>.json``, sharded by the first two hex digits of the key's SHA-256 to limit directory size."""
    return concat(substring(sha2(key, 256), 1, 2), lit(f"/{kind}-"), key, lit(".json"))


def write_objects(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Write each row to its own file as a JSON object and return the file metadata."""
    content = to_object(*df.columns).cast("binary")
    return write_files(
        repartition_files(df.select(path.alias("path"), content.alias("content"))), root
    )


def read_objects(spark: SparkSession, root: str, columns: ColumnTypes) -> DataFrame:
    """Read documents written by :func:`write_objects`, one row per document."""
    return _read_block_lines(_split_into_blocks(spark, root, BLOCK_BYTES), root).select(
        _decode_line(columns)
    )


def write_arrays(
    df: DataFrame, root: str, path: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Write the rows for each path as a sorted JSON array, one element per line, and return the file metadata.

    Arrays can be arbitrarily large and span multiple partitions. Rows are range-partitioned, sorted, serialized and
    spooled to shared storage. Only the final concatenation of segments, a plain byte copy, uses a single task per file.
    """
    spool_dir = new_folder(df.sparkSession, "spool")
    spool_root = spool_dir.path
    sorted_df = (
        df.withColumn("_path", path)
        .repartitionByRange("_path", *order_by)
        .sortWithinPartitions("_path", *order_by)
    )
    encoded_df = sorted_df.select(
        col("_path").alias("path"),
        to_object(*df.columns).cast("binary").alias("element"),
    )
    segments_df = encoded_df.mapInArrow(
        lambda batches: _spool_batches(batches, Folder(spool_root)), _SEGMENT_SCHEMA
    )
    sorted_segments = sort_array(
        collect_list(struct("slice", "batch", "spool", "start", "length"))
    )
    documents_df = repartition_files(
        segments_df.groupBy("path").agg(sorted_segments.alias("pieces"))
    )
    written_df = for_each_file(
        documents_df, [spool_root, root], _concat_segments, drop=["pieces"]
    )
    spool_dir.remove()
    return written_df


def _spool_batches(
    batches: Iterator[pa.RecordBatch], spools: Folder
) -> Iterator[pa.RecordBatch]:
    """Write each batch's elements to a spool file and yield the byte range of each path's segment."""
    for batch_index, batch in enumerate(batches):
        spool_metadata = {
            "slice": TaskContext.get().partitionId(),
            "batch": batch_index,
            "spool": uuid4().hex,
        }
        payloads, segments, offset = [], [], 0
        for path, elements in groupby(
            zip(batch["path"].to_pylist(), batch["element"].to_pylist()), itemgetter(0)
        ):
            payload = _SEPARATOR.join(element for _, element in elements)
            payloads.append(payload)
            segments.append(
                {
                    "path": path,
                    **spool_metadata,
                    "start": offset,
                    "length": len(payload),
                }
            )
            offset += len(payload)
        spools.write(spool_metadata["spool"], payloads)
        yield pa.RecordBatch.from_pylist(segments)


def _concat_segments(document: dict, spools: Folder, target: Folder) -> Checksum:
    def iter_chunks() -> Iterator[bytes]:
        for index, segment in enumerate(document["pieces"]):
            yield _SEPARATOR if index else b"[\n"
            yield from spools.read(
                segment["spool"], segment["start"], segment["length"]
            )
        yield b"\n]\n"

    return target.write(document["path"], iter_chunks())


def read_arrays(
    spark: SparkSession, root: str, columns: ColumnTypes, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read arrays written by :func:`write_arrays`, one row per element, with its 1-based position in ``place``.

    Arrays larger than a block are split across tasks. Only these are read twice, first to count the elements per block.
    """
    blocks_df = _split_into_blocks(spark, root, block_bytes)
    counts_df = (
        _read_block_lines(blocks_df.filter(col("size_bytes") > block_bytes), root)
        .groupBy("path", "start")
        .count()
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("path").orderBy("start")
    ) - col("count")
    offsets_df = materialize(
        counts_df.select("path", "start", preceding_count.alias("earlier")), "offsets"
    )
    position = zeroifnull("earlier") + col("index") + 1
    return (
        _read_block_lines(blocks_df, root)
        .join(offsets_df, ["path", "start"], "left")
        .select(_decode_line(columns), position.alias("place"))
    )


def _decode_line(columns: ColumnTypes) -> Column:
    return inline(array(from_json("line", to_ddl(columns), {"mode": "FAILFAST"})))


def _split_into_blocks(spark: SparkSession, root: str, block_bytes: int) -> DataFrame:
    """Split documents into byte ranges. Spark's file sources would list millions of files in a single process."""
    documents_df = list_files(spark, root).filter(
        col("path").endswith(".json") & (col("size_bytes") > 0)
    )
    block_start = explode(sequence(lit(0), col("size_bytes") - 1, lit(block_bytes)))
    return documents_df.select(
        "path", "size_bytes", block_start.alias("start")
    ).withColumn("end", col("start") + block_bytes)


def _read_block_lines(blocks_df: DataFrame, root: str) -> DataFrame:
    """Read the JSON objects that start in each block, returning each as a ``line`` with its ``index`` in the block."""
    root = storage.qualify_path(blocks_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        return to_record_batches(
            {
                "path": block["path"],
                "start": block["start"],
                "index": index,
                "line": line,
            }
            for batch in batches
            for block in batch.to_pylist()
            for index, line in enumerate(
                _iter_json_objects(
                    folder.lines(block["path"], block["start"], block["end"])
                )
            )
        )

    return repartition_files(blocks_df, "path", "start").mapInArrow(
        read_partition, "path string, start bigint, index bigint, line string"
    )


def _iter_json_objects(lines: Iterator[bytes]) -> Iterator[str]:
    return (line.rstrip(_SEPARATOR).decode() for line in lines if line.startswith(b"{"))

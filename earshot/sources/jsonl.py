"""JSON Lines directories that buffer collected records before they are loaded into the landing zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    try_url_decode,
    when,
)

from earshot.functions.payloads import JSON_OUTPUT, parse_json_object
from earshot.functions.text import is_blank
from earshot.schemas import ColumnTypes, to_ddl
from earshot.sources.tables import Table, escape_glob_paths

MAX_FILE_BYTES = 128 * 1024**2

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def jsonl_table(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes | None = None,
    partition_by: tuple[str, ...] = (),
    max_file_bytes: int = MAX_FILE_BYTES,
    record_bytes: int = 1024,
) -> Table:
    """Return a table backed by a directory of ``.jsonl`` or ``.json`` files with one object per line.

    Appends preserve null fields and existing files, and roll over to a new, uniquely named file at ``max_file_bytes``.
    Spark limits files by record count, so the limit is converted using ``record_bytes``, the typical record size.
    """
    read_options = {"pathGlobFilter": "*.{jsonl,json}", "timeZone": "UTC"}
    write_options = {
        **JSON_OUTPUT,
        "maxRecordsPerFile": str(max(1, max_file_bytes // record_bytes)),
    }
    return Table(
        spark, path, columns, partition_by, "json", read_options, write_options
    )


def read_lines(table: Table, paths: Sequence[str]) -> DataFrame:
    """Read each non-blank ``line`` of the given files, with its source ``file`` and parsed ``record``.

    The record is null unless the line is a single complete JSON object. ``position`` orders the lines within a file.
    """
    lines_df = table.spark.read.text(escape_glob_paths(paths)).select(
        _url_decode_path(col("_metadata.file_path")).alias("file"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("position"),
        col("value").alias("line"),
    )
    if table.columns:
        schema_ddl = to_ddl(table.columns)
    else:
        inferred_df = table.read_paths(paths).drop(
            "_corrupt_record", *table.partition_by
        )
        typed_df = inferred_df.withColumns(
            dict.fromkeys(table.partition_by, lit(None).cast("string"))
        )
        schema_ddl = typed_df.schema.toDDL() or "value string"
    parsed_df = lines_df.filter(~is_blank("line")).withColumn(
        "record", explode(array(parse_json_object("line", schema_ddl)))
    )
    record = col("record")
    for partition_col in table.partition_by:
        raw_value = regexp_extract("file", f".*/{partition_col}=([^/]+)/", 1)
        partition_value = when(raw_value == _HIVE_DEFAULT_PARTITION, "").when(
            raw_value != "", _url_decode_path(raw_value)
        )
        record = record.withField(
            partition_col, coalesce(partition_value, f"record.{partition_col}", lit(""))
        )
    return parsed_df.withColumn("record", record)


def _url_decode_path(path: Column) -> Column:
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

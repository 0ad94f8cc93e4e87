"""Headerless CSV exports with RFC 4180 quoting that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.times import ISO_OUTPUT
from earshot.schemas import ColumnTypes, to_ddl
from earshot.sources import storage

_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then strip from the data.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_OUTPUT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export in a directory. Nulls are written as empty fields and empty strings as ``""``.

    Raises ``FileExistsError`` without modifying the path if it contains anything other than a previous export.
    """
    spark = df.sparkSession
    unexpected_paths = set(storage.glob(spark, f"{path}/*")) - set(
        storage.glob(spark, f"{path}/{{part-*.csv,.*.crc,_SUCCESS,_temporary}}")
    )
    if unexpected_paths or storage.is_file(spark, path):
        raise FileExistsError(f"{path} holds something other than a CSV export")
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read an export written by :func:`write_csv`."""
    # Spark reads any field equal to nullValue as null, quoted or not. A sentinel that matches no field ensures that
    # only unquoted empty fields become null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(to_ddl(columns)).options(**options).csv(path)

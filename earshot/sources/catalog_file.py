"""Read and write the human-editable tracking catalog, a single JSON array of companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, posexplode

from earshot.functions.payloads import parse_json_object
from earshot.schemas import CATALOG, to_ddl
from earshot.sources import storage
from earshot.sources.documents import write_arrays
from earshot.sources.files import Folder


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalog file. Entries without an ``entry_no`` are numbered by position.

    Raises ``ValueError`` unless the file is one complete JSON array, as a partial catalog would silently drop products.
    """
    wrapped_json = concat(lit('{"entries":'), "value", lit("}"))
    entries = parse_json_object(
        wrapped_json, f"entries: array<struct<{to_ddl(CATALOG)}>>"
    )["entries"]
    parsed_df = spark.read.text(path, wholetext=True).select(entries.alias("entries"))
    if parsed_df.filter(col("entries").isNotNull()).count() != 1:
        raise ValueError(f"{path} is not a JSON array of companies")
    exploded_df = parsed_df.select(posexplode("entries").alias("position", "entry"))
    entry_no = coalesce("entry.entry_no", "position")
    return exploded_df.select(
        entry_no.alias("entry_no"), "entry.company_id", "entry.products"
    )


def write_catalog(catalog_df: DataFrame, path: str) -> None:
    """Write or overwrite a catalog file, with entries sorted by ``entry_no``."""
    root, file_name = storage.qualify_path(catalog_df.sparkSession, path).rsplit("/", 1)
    if write_arrays(
        catalog_df.select(*CATALOG), root, lit(file_name), ["entry_no"]
    ).isEmpty():
        Folder(root).write(file_name, [b"[]\n"])

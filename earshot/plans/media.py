"""Pipeline for videos, thumbnails and audio: through the buffer, landing and trusted zones into product folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from earshot.operators.catalog import TIERS, Tier
from earshot.operators.frames import union_all
from earshot.operators.media import (
    CONTENT_COLUMNS,
    RECENCY_COLUMNS,
    flag_path_conflicts,
    upsert_files,
    plan_copies,
    plan_publication,
)
from earshot.operators.ranking import keep_max_per_key
from earshot.operators.skew import is_single_wave
from earshot.schemas import PRODUCT_KEY
from earshot.sources import files
from earshot.sources.scratch import materialize, new_folder
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import Table

# Within a zone, media files are stored under youtube-<query_hash>/<kind>/, next to the zone's tables.
MEDIA_PREFIX = "youtube-"
MEDIA_KEEP_LEVELS = 2
MEDIA_PATH_PREFIXES = (
    *(f"{zone}/{MEDIA_PREFIX}" for zone in ("buffer", "landing", "trusted")),
    "exploitation/",
)

CHECKSUMS_SCHEMA = {
    "path": "string",
    "size_bytes": "bigint",
    "last_modified": "timestamp",
    "sha256": "string",
}


def store_downloads(downloads: DataFrame, lake_root: str) -> DataFrame:
    """Write the latest successful download of each file to its keyword's buffer folder, and return the stored files.

    File content is read once. Downloads with a unique path are written directly; only conflicting ones are shuffled.
    """
    has_conflict = col("contested")
    content = col("content")
    flagged = flag_path_conflicts(downloads).withColumns(
        {"held": when(has_conflict, content), "content": when(~has_conflict, content)}
    )
    first_pass = files.write_files(
        files.repartition_files(flagged) if is_single_wave(downloads) else flagged,
        lake_root,
    )
    latest_downloads = keep_max_per_key(
        first_pass.filter(has_conflict), ["path"], [*RECENCY_COLUMNS, "held"]
    )
    second_pass = files.write_files(
        latest_downloads.select("path", col("held").alias("content")), lake_root
    )
    return (
        first_pass.filter(~has_conflict).select(*second_pass.columns).union(second_pass)
    )


def copy_folder(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str = MEDIA_PREFIX,
    keep_levels: int = MEDIA_KEEP_LEVELS,
) -> DataFrame:
    """Recursively copy the files under ``prefix``, flattening all but the first ``keep_levels`` directory levels.

    Files with colliding target paths are all skipped, since choosing one would lose the others. Returns every source
    file with its target, checksum and ``status``, which is ``'copied'`` or ``'collision'``.
    """
    copy_plan = plan_copies(
        files.checksum_files(files.list_files(spark, source, prefix), source),
        keep_levels,
    )
    files.copy_files(copy_plan.filter(~col("collides")), source, target)
    status = when(col("collides"), "collision").otherwise("copied")
    return copy_plan.select(
        "source_path", "target_path", status.alias("status"), *CONTENT_COLUMNS
    )


def move_folder(
    spark: SparkSession,
    source: str,
    target: str,
    managed_dir: ManagedDirectory | None = None,
    prefix: str = MEDIA_PREFIX,
    keep_levels: int = MEDIA_KEEP_LEVELS,
) -> DataFrame:
    """Run :func:`copy_folder`, then delete the copied source files and set their ``status`` to ``'moved'``.

    Nothing is deleted until every copy has succeeded, so after an interruption each file is at its source, its target
    or both, and any process can finish the copies by retrying. Sources are deleted only if they are in ``managed_dir``,
    a directory created by this run. Otherwise their status stays ``'copied'``, meaning their owner can delete them.
    """
    report = copy_folder(spark, source, target, prefix, keep_levels)
    if managed_dir is None or not managed_dir.holds_folder(source):
        return report
    copied = report.filter(col("status") == "copied")
    files.remove_files(
        copied.select(col("source_path").alias("path")), source, managed_dir
    )
    return report.replace("copied", "moved", "status")


def publish_media(
    catalog: DataFrame, lake_root: str, tiers: Mapping[str, Tier] = TIERS
) -> DataFrame:
    """Copy the trusted media for each product's keywords to its attachment paths, and return the copied files."""
    trusted_files = files.list_files(
        catalog.sparkSession, lake_root, f"trusted/{MEDIA_PREFIX}"
    )
    copy_plan = plan_publication(
        files.checksum_files(trusted_files, lake_root), catalog, tiers
    )
    copied = files.copy_files(copy_plan, lake_root, lake_root)
    return copied.select(
        col("target_path").alias("path"), *PRODUCT_KEY, "query_hash", *CONTENT_COLUMNS
    )


def list_stored_media(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the ``path``, size and checksum of every media file in the lake.

    Checksums are cached in the lake, so a file is read only if it is new or its size or modification time has changed.
    """
    checksum_table = _checksum_table(spark, lake_root)
    listing = files.list_files(spark, lake_root, MEDIA_PATH_PREFIXES)
    media_files = materialize(
        listing.join(checksum_table.read().distinct(), listing.columns, "left"), "media"
    )
    checksums = media_files.dropna(subset="sha256")
    uncached_files = media_files.filter(col("sha256").isNull())
    if not uncached_files.isEmpty():
        new_checksums = files.checksum_files(uncached_files, lake_root)
        checksum_table.append(new_checksums)
        checksums = checksums.unionByName(new_checksums)
    return checksums.select("path", *CONTENT_COLUMNS)


def run_media_pipeline(
    downloads: DataFrame,
    catalog: DataFrame,
    lake_root: str,
    tiers: Mapping[str, Tier] = TIERS,
) -> DataFrame:
    """Run the scheduled job that promotes new downloads and existing media files through all zones.

    The job is idempotent: a file is written only if it is new or its content differs, so a repeated or resumed run does
    only the remaining work. Downloads are staged in a per-run directory. Those with colliding targets go to the lake's
    buffer, and keep colliding until their owner resolves the conflict. Returns a report as :func:`move_folder` does.
    """
    spark = downloads.sparkSession
    staging = new_folder(downloads.sparkSession, "media")
    stored_files = list_stored_media(spark, lake_root)
    written_dfs = []

    def get_zone_files(zone: str) -> DataFrame:
        return stored_files.filter(col("path").startswith(f"{zone}/"))

    def copy_changed_files(copy_plan: DataFrame, source_root: str) -> None:
        changed = copy_plan.select("source_path", "target_path", *CONTENT_COLUMNS).join(
            stored_files.withColumnRenamed("path", "target_path"),
            ["target_path", "sha256"],
            "left_anti",
        )
        written_dfs.append(
            files.copy_files(changed, source_root, lake_root).withColumnRenamed(
                "target_path", "path"
            )
        )

    staged_files = store_downloads(downloads, staging.path)
    buffer_files = upsert_files(
        get_zone_files("buffer").withColumn("fresh", lit(False)),
        staged_files.withColumn("fresh", lit(True)),
    )
    to_landing = _plan_zone_copies(buffer_files, "landing")
    has_collision = col("collides")
    is_staged = col("fresh")
    # Refresh files left in the buffer, or a stale copy would later overwrite a newer download in landing.
    buffer_paths = get_zone_files("buffer").select(
        col("path").alias("source_path"), lit(True).alias("was_left")
    )
    retained = to_landing.join(buffer_paths, "source_path", "left").filter(
        is_staged & (has_collision | col("was_left"))
    )
    to_buffer = retained.drop("was_left").withColumn("target_path", col("source_path"))
    copy_changed_files(
        to_landing.filter(is_staged & ~has_collision).unionByName(to_buffer),
        staging.path,
    )
    staging.remove()

    to_trusted = _plan_zone_copies(
        upsert_files(get_zone_files("landing"), _select_target_files(to_landing)),
        "trusted",
    )
    copy_changed_files(to_landing.filter(~is_staged & ~has_collision), lake_root)
    copy_changed_files(to_trusted.filter(~has_collision), lake_root)
    copy_changed_files(
        plan_publication(
            upsert_files(get_zone_files("trusted"), _select_target_files(to_trusted)),
            catalog,
            tiers,
        ),
        lake_root,
    )
    _checksum_table(spark, lake_root).append(union_all(written_dfs).hint("rebalance"))

    status = (
        when(has_collision, "collision").when(is_staged, "moved").otherwise("copied")
    )
    return to_landing.select(
        "source_path", "target_path", status.alias("status"), *CONTENT_COLUMNS
    )


def _plan_zone_copies(source_files: DataFrame, target_zone: str) -> DataFrame:
    """Build a plan to copy files into ``target_zone``. Each source path must start with its current zone."""
    copy_plan = plan_copies(source_files, MEDIA_KEEP_LEVELS + 1)
    return materialize(
        copy_plan.withColumn(
            "target_path", regexp_replace("target_path", r"\A[^/]+", target_zone)
        ),
        "copies",
    )


def _select_target_files(copy_plan: DataFrame) -> DataFrame:
    return copy_plan.filter(~col("collides")).select(
        col("target_path").alias("path"), *CONTENT_COLUMNS
    )


def _checksum_table(spark: SparkSession, lake_root: str) -> Table:
    return Table(spark, f"{lake_root}/checksums", CHECKSUMS_SCHEMA)

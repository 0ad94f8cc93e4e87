"""SparkSession builders tuned for the library's jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds its own JARs, and per-session class loaders would make every stream recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late messages, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master set by ``spark-submit``."""
    return (
        SparkSession.builder.appName("earshot")
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for small inputs and cheap directory listing."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session({**local_conf, **(extra_conf or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"

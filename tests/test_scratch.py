import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from earshot.sources import scratch
from tests.support import to_local_path, collect_values


def test_checkpoint_is_deleted_only_after_next_is_written(spark):
    def count_checkpoint_dirs() -> int:
        return len(
            list(
                to_local_path(scratch.get_scratch_root(spark)).glob(
                    "earshot-doubling-*"
                )
            )
        )

    with scratch.scope():
        checkpointer, df = scratch.IterationCheckpointer("doubling"), spark.range(3)
        for _ in range(3):
            df = checkpointer.store(df.withColumn("id", 2 * col("id")))
        assert count_checkpoint_dirs() == 1
        with pytest.raises(PySparkException):
            checkpointer.store(
                df.withColumn(
                    "id", raise_error("A failure, made up for the test").cast("bigint")
                )
            )
        assert collect_values(df, "id") == [0, 8, 16]
    assert count_checkpoint_dirs() == 0

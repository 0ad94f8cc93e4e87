import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from earshot.sources.jsonl import jsonl_table
from earshot.sources.scratch import materialize, new_folder, scope, get_scratch_root
from earshot.sources.tables import COMMIT_MARKER, Table, write_noop
from tests.support import create_df, to_local_path, collect_rows

TABLE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), TABLE_SCHEMA, ("key",))


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == list(TABLE_SCHEMA.items()) and table.read().isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_appends_accumulate_and_preserve_string_partition_values(
    spark, table, file_format
):
    table = replace(table, format=file_format)
    rows = [("", 0), ("00123456", 1), ("1e5", None), ("a/b=c%20 é*", 3)]
    table.append(create_df(spark, TABLE_SCHEMA, rows))
    table.append(create_df(spark, TABLE_SCHEMA, rows[:1]))
    assert collect_rows(table.read()) == [rows[0], *rows]


def test_named_load_is_idempotent(spark, table):
    assert table.append(create_df(spark, TABLE_SCHEMA, [("a", 1)]), "first") is not None
    assert table.append(create_df(spark, TABLE_SCHEMA, [("a", 2)]), "first") is None
    assert collect_rows(table.read()) == [("a", 1)]


def test_rejects_path_traversal_in_load_name(spark, table):
    with pytest.raises(ValueError, match="cannot name a load"):
        table.append(create_df(spark, TABLE_SCHEMA, []), "x/../..")


def test_uncommitted_load_is_invisible_and_can_be_retried(spark, table, tmp_path):
    df = create_df(spark, TABLE_SCHEMA, [("a", 1)])
    table.append(df, "stopped", manifest=df)
    (tmp_path / "table" / "load=stopped" / COMMIT_MARKER).unlink()
    assert table.read().isEmpty() and table.manifests(TABLE_SCHEMA).isEmpty()
    table.append(df, "stopped", manifest=df)
    assert collect_rows(table.read()) == [("a", 1)] and collect_rows(
        table.manifests(TABLE_SCHEMA)
    ) == [("a", 1, "stopped")]


def test_read_includes_externally_written_files_and_predecessor_table(
    spark, table, tmp_path
):
    create_df(spark, TABLE_SCHEMA, [("plain", 1)]).write.partitionBy("key").parquet(
        table.path
    )
    create_df(spark, TABLE_SCHEMA, [("old", 2)]).write.parquet(str(tmp_path / "old"))
    table = replace(
        table, predecessor=Table(spark, str(tmp_path / "old"), TABLE_SCHEMA)
    )
    table.append(create_df(spark, TABLE_SCHEMA, [("new", 3)]))
    assert collect_rows(table.read()) == [("new", 3), ("old", 2), ("plain", 1)]


def test_overwrite_partitions_rejects_unpartitioned_and_append_only_tables(
    spark, table
):
    with pytest.raises(ValueError, match="no partitions"):
        replace(table, partition_by=()).overwrite_partitions(
            create_df(spark, TABLE_SCHEMA, [])
        )
    table.append(create_df(spark, TABLE_SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="append-only"):
        table.overwrite_partitions(create_df(spark, TABLE_SCHEMA, [("a", 2)]))


def test_jsonl_preserves_nulls_and_rolls_files_at_size_limit(spark, tmp_path):
    json_table = jsonl_table(
        spark,
        str(tmp_path),
        TABLE_SCHEMA,
        ("key",),
        max_file_bytes=150,
        record_bytes=15,
    )
    for _ in range(2):
        json_table.append(
            create_df(spark, TABLE_SCHEMA, [("a", None)] * 25 + [("b", None)])
        )
    files = list(tmp_path.glob("*/key=a/*.json"))
    assert (
        len({file.name for file in files}) == 6
        and max(file.stat().st_size for file in files) <= 150
    )
    assert [json.loads(line) for file in files for line in file.open()] == [
        {"value": None}
    ] * 50


def test_noop_write_evaluates_every_row(spark):
    with pytest.raises(PySparkException, match="computed"):
        write_noop(spark.range(9).select(assert_true(col("id") < 8, "computed")))


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scope_deletes_only_directories_created_inside_it(spark):
    outer_dir = new_folder(spark, "before")
    with scope():
        scoped_dir = new_folder(spark, "inside")
        assert to_local_path(scoped_dir.path).exists()
    assert (
        to_local_path(outer_dir.path).exists()
        and not to_local_path(scoped_dir.path).exists()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_remove_files_skips_paths_outside_managed_directory(spark, tmp_path):
    managed_dir = new_folder(spark, "own")
    sibling_dir = new_folder(spark, "neighbour")
    managed_file = to_local_path(managed_dir.path) / "file"
    sibling_file = to_local_path(sibling_dir.path) / "file"
    managed_file.touch()
    sibling_file.touch()
    external_paths = [
        f"{sibling_dir.path}/file",
        f"{managed_dir.path}/../{sibling_file.parent.name}/file",
    ]
    assert (
        managed_dir.remove_files([f"{managed_dir.path}/file", *external_paths])
        == external_paths
    )
    assert sibling_file.exists() and not managed_file.exists()

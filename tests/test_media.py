from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from earshot import schemas
from earshot.operators.media import flag_path_conflicts, list_folder_contents
from earshot.operators.unify import with_attachments
from earshot.plans.media import move_folder, run_media_pipeline, store_downloads
from earshot.queries import media, media_sql
from earshot.sources import files
from earshot.sources.dataset import Dataset
from earshot.sources.scratch import new_folder
from tests.odd_tables import keyword_hash, product
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    fail_first_task_attempt,
    create_df,
    to_local_path,
    collect_rows,
    run_sql,
    collect_values,
)

QUERY_HASH = keyword_hash("one")
VIDEOS_DIR = f"youtube-{QUERY_HASH}/videos"
FILE_CONTENTS_SCHEMA = {"path": "string", "content": "binary"}


def write_files(root: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def create_media_blobs_df(spark, *downloads, kind="videos"):
    rows = [
        (i, QUERY_HASH, kind, name, content, at("2025-03-10"))
        for i, (name, content) in enumerate(downloads)
    ]
    return create_df(spark, schemas.MEDIA_BLOBS, rows)


def test_stores_latest_successful_download_and_skips_unsafe_names(spark, tmp_path):
    large_content = bytes(range(256)) * 10_000
    downloads = [
        ("a.gz", b"old"),
        ("a.gz", large_content),
        ("a.gz", None),
        ("_b.mp4", b""),
        ("../../../../c.mp4", b"x"),
    ]
    for _ in range(2):
        store_downloads(
            create_media_blobs_df(spark, *downloads), str(tmp_path / "lake")
        )
    assert read_files(tmp_path) == {
        f"lake/buffer/{VIDEOS_DIR}/a.gz": large_content,
        f"lake/buffer/{VIDEOS_DIR}/_b.mp4": b"",
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain path"):
        files.write_files(
            create_df(spark, FILE_CONTENTS_SCHEMA, [("../x", b"x")]),
            str(tmp_path / "lake"),
        )
    assert read_files(tmp_path) == {}


def test_write_files_is_idempotent_under_task_retries(spark, tmp_path):
    df = create_df(
        spark, FILE_CONTENTS_SCHEMA, [(f"d/{n}", bytes([n])) for n in range(20)]
    )
    assert files.write_files(fail_first_task_attempt(df), str(tmp_path)).count() == 20
    assert read_files(tmp_path) == {f"d/{n}": bytes([n]) for n in range(20)}


def test_list_files_supports_recursive_and_non_recursive_listing(spark, tmp_path):
    names = ["a/.hidden", "a/_empty", "a/b/c/d/e/deep", "ab", "b/other"]
    write_files(tmp_path, dict.fromkeys([*names, f"a/{files.TEMP_FILE_PREFIX}1"], b""))

    def list_paths(*args):
        return collect_values(files.list_files(spark, str(tmp_path), *args), "path")

    assert list_paths() == names
    assert list_paths("a") == names[:4]
    assert list_paths("a/", False) == names[:2]
    assert list_paths("a/", False, True) == [*names[:2], "a/b/"]
    assert list_paths("absent/") == []


def test_move_folder_flattens_paths_skips_collisions_and_resumes_after_failed_copy(
    spark,
):
    scratch_dir = new_folder(spark, "lake")
    buffer = to_local_path(scratch_dir.path) / "buffer"
    landing = to_local_path(scratch_dir.path) / "landing"
    colliding_files = {f"{VIDEOS_DIR}/a.mp4": b"1", f"{VIDEOS_DIR}/retry/a.mp4": b"2"}
    buffered_files = colliding_files | {
        f"{VIDEOS_DIR}/x/y/_b.mp4": b"",
        f"{VIDEOS_DIR}/A.mp4": b"3",
    }
    write_files(buffer, buffered_files)

    conflicting_dir = landing / VIDEOS_DIR / "A.mp4"
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(PySparkException):
        move_folder(spark, str(buffer), str(landing), scratch_dir)
    assert read_files(buffer) == buffered_files

    conflicting_dir.rmdir()
    report = move_folder(spark, str(buffer), str(landing), scratch_dir)
    assert collect_values(report, "status") == [
        "collision",
        "collision",
        "moved",
        "moved",
    ]
    assert read_files(buffer) == colliding_files
    assert read_files(landing) == {
        f"{VIDEOS_DIR}/_b.mp4": b"",
        f"{VIDEOS_DIR}/A.mp4": b"3",
    }


def test_move_folder_completes_copies_without_deleting_unowned_sources(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_files(source, {"x/y/a.mp4": b"1", "b.mp4": b"2"})
    write_files(target, {"b.mp4": b"2"})
    for scratch_dir in (None, new_folder(spark, "lake")):
        report = move_folder(
            spark, str(source), str(target), scratch_dir, prefix="", keep_levels=0
        )
        assert collect_rows(report, "source_path", "status") == [
            ("b.mp4", "copied"),
            ("x/y/a.mp4", "copied"),
        ]
    assert read_files(source) == {"x/y/a.mp4": b"1", "b.mp4": b"2"} and read_files(
        target
    ) == {"a.mp4": b"1", "b.mp4": b"2"}
    with pytest.raises(PermissionError):
        files.remove_files(
            report.selectExpr("source_path AS path"), str(source), scratch_dir
        )


def test_pipeline_retains_colliding_files_and_does_not_rewrite_unchanged_content(
    spark, tmp_path, stop_at
):
    catalog = create_df(
        spark, schemas.CATALOG, [(0, "acme", [product("phone", ["one"])])]
    )
    run_media_pipeline(
        create_media_blobs_df(spark, ("a.mp4", b"0"), ("b.mp4", b"same")),
        catalog,
        str(tmp_path),
    )
    batch_df = create_media_blobs_df(
        spark,
        ("a.mp4", b"1"),
        ("retry/a.mp4", b"2"),
        ("b.mp4", b"same"),
        ("c.mp4", b"new"),
    )
    with stop_at("earshot.plans.media.plan_publication"):
        run_media_pipeline(batch_df, catalog, str(tmp_path))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.mp4")}

    report = run_media_pipeline(
        create_media_blobs_df(spark, ("b.mp4", b"same")), catalog, str(tmp_path)
    )
    assert collect_values(report, "status") == ["collision", "collision", "moved"]
    assert read_files(tmp_path / "buffer" / VIDEOS_DIR) == {
        "a.mp4": b"1",
        "retry/a.mp4": b"2",
    }
    published_files = read_files(tmp_path / "exploitation/acme/phone/videos/youtube")
    assert published_files == {"a.mp4": b"0", "b.mp4": b"same", "c.mp4": b"new"}
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_path_conflicts_are_detected_without_scanning_content(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(
        flag_path_conflicts(Dataset(spark, data_dir).read("media_blobs"))
    )
    assert sorted(
        "content" in line for line in plan.splitlines() if "FileScan" in line
    ) == [False, True]


def test_store_media_files_matches_sql_when_large_scan_skips_repartition(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("earshot.plans.media.is_single_wave", lambda scan: False)
    assert_same_rows(
        media.store_media_files(spark, odd_dir),
        run_sql(odd_dir, media_sql.STORE_MEDIA_FILES),
    )


def test_list_files_distributes_deep_subtree_across_tasks(spark, tmp_path):
    write_files(tmp_path, {f"a/b/c/{i}/file": b"" for i in range(40)})
    listing = files.list_files(spark, str(tmp_path))
    files_per_task = [
        len(pq.read_table(file)["size_bytes"].drop_null())
        for file in listing.inputFiles()
    ]
    assert sum(files_per_task) == 40 and max(files_per_task) < 15


def test_pipeline_publishes_to_attachment_paths_and_copies_only_changed_files(
    spark, tmp_path
):
    catalog = create_df(
        spark, schemas.CATALOG, [(0, "Acme", [product("Phone", ["One"])])]
    )
    run_media_pipeline(
        create_media_blobs_df(
            spark, ("v.jpg", b"1"), ("w.jpg", b"2"), kind="thumbnails"
        ),
        catalog,
        str(tmp_path),
    )
    post = create_df(
        spark,
        dict.fromkeys(schemas.PRODUCT_POST_KEY, "string"),
        [("acme", "phone", "youtube", "v")],
    )
    [[attachment]] = collect_values(with_attachments(post), "image_attachments")
    original_mtime = (tmp_path / attachment).stat().st_mtime_ns

    run_media_pipeline(
        create_media_blobs_df(spark, ("w.jpg", b"3"), kind="thumbnails"),
        catalog,
        str(tmp_path),
    )
    assert read_files((tmp_path / attachment).parent) == {"v.jpg": b"1", "w.jpg": b"3"}
    assert (tmp_path / attachment).stat().st_mtime_ns == original_mtime


def test_list_folder_contents_returns_direct_children(spark):
    sizes = {"a/z/1": 1, "a/z/2": 2, "a/b": 3, "c": 4}
    listing = create_df(
        spark, {"path": "string", "size_bytes": "bigint"}, sizes.items()
    )
    assert collect_rows(list_folder_contents(listing, "a/")) == [
        ("a/", "b", False, 3, 2),
        ("a/", "z", True, None, 1),
    ]


def test_lake_inventory_matches_stored_files(spark, odd_dir):
    start_time = datetime.now(UTC).replace(microsecond=0)
    inventory = media.lake_inventory(spark, odd_dir).toArrow().to_pylist()
    stored_files = run_sql(odd_dir, media_sql.STORE_MEDIA_FILES).select(
        ["path", "size_bytes"]
    )
    assert sorted(
        (file["path"], file["size_bytes"]) for file in inventory
    ) == collect_rows(stored_files)
    formatted_sizes = {
        0: "0B",
        1: "1.0 B",
        500: "500.0 B",
        1152: "1.12 KB",
        1536: "1.5 KB",
    }
    mime_types = {"mp4": "video/mp4", "jpg": "image/jpeg", "mp3": "audio/mpeg"}
    for file in inventory:
        path = Path(file["path"])
        assert (file["base_name"], file["extension"]) == (
            path.name,
            path.suffix[1:].lower(),
        )
        assert file["mime_type"] == mime_types.get(file["extension"], "unknown")
        assert (
            file["size_text"] == formatted_sizes[file["size_bytes"]]
            and file["last_modified"] >= start_time
        )

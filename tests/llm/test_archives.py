"""Tests for ARC to WARC conversion. The archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length

from earshot.llm.__main__ import main
from earshot.llm.arc import ArcReader
from earshot.llm.archive_conversion import convert_archives, resolve_revisits
from earshot.llm.warc import header, read_warc
from tests.support import at, fail_first_task_attempt, create_df, collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://forged.example/ 1.1.1.1 19990101000000 text/html 5\n\xff\x00"


def record(
    url: str,
    content: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 302 fac06915 http://moved.example/ 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def description(version: int) -> bytes:
    return record(
        "filedesc://old.arc",
        b"%d 0 Crawler\nURL and so on\n" % version,
        version,
        kind="text/plain",
    )


def listing(spark, *paths):
    return create_df(
        spark,
        {"path": "string", "number": "string"},
        [(path, "extra") for path in paths],
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_by_version_and_reads_content_by_length(version):
    edge_case_record = record(
        "http://a.example/my page 2.html",
        ADVERSARIAL_PAYLOAD,
        version,
        "199611041421",
        "text/html; charset=latin1",
    )
    reader = ArcReader(
        io.BytesIO(
            description(version)
            + edge_case_record
            + record("dns:a.example", b"", version)
        )
    )
    first, second, third = reader
    assert (first.describes_file, second.describes_file, reader.faults) == (
        True,
        False,
        0,
    )
    assert second.fields["url"] == "http://a.example/my page 2.html"
    assert second.fields["content_type"] == "text/html; charset=latin1"
    assert (second.version, second.date) == (version, at("1996-11-04T14:21"))
    assert (second.content, third.content) == (ADVERSARIAL_PAYLOAD, b"")
    assert (
        second.fields.get("location") == {1: None, 2: "http://moved.example/"}[version]
    )


def test_corrupt_data_is_skipped_and_counted():
    bad_date = record("http://a.example/", b"lost", date="19961399000000")
    reader = ArcReader(
        io.BytesIO(
            description(1)
            + bad_date
            + record("b:", b"kept")
            + record("c:", b"cut short")[:-7]
        )
    )
    assert [(parsed.content, parsed.is_truncated) for parsed in reader][1:] == [
        (b"kept", False),
        (b"cut", True),
    ]
    assert reader.faults == 2

    members = (
        gzip.compress(description(1))
        + gzip.compress(record("a:", bytes(range(256))))[:-40]
    )
    reader = ArcReader(gzip.GzipFile(fileobj=io.BytesIO(members)))
    assert (len(list(reader)), reader.faults) == (1, 1)
    with pytest.raises(ValueError, match="version 3"):
        list(ArcReader(io.BytesIO(description(3))))


def test_archives_round_trip_with_deduplicated_payloads(spark, tmp_path):
    shared = ADVERSARIAL_PAYLOAD.ljust(1000, b".")
    small = b"s" * 999
    huge = bytes(range(256)) * 20_000
    payloads = {
        "early": shared,
        "tie": shared,
        "late": shared,
        "small1": small,
        "small2": small,
    }
    payloads |= {"empty": b"", "huge": huge}
    dates = {"early": "19950101000000", "tie": "19950101000000"}

    def build_arc_records(version: int, *names: str) -> list[bytes]:
        captures = (
            record(
                f"http://{n}/",
                HTTP_HEADER + payloads[n],
                version,
                dates.get(n, "20010203040506"),
            )
            for n in names
        )
        return [description(version), *captures]

    source = tmp_path / "arc"
    target = tmp_path / "warc"
    (source / "deep").mkdir(parents=True)
    (source / "a.arc").write_bytes(
        b"".join(build_arc_records(1, "late", "small1", "empty"))
        + record("ftp://a b", shared)
    )
    (source / "deep/b.arc.gz").write_bytes(
        b"".join(
            map(gzip.compress, build_arc_records(2, "early", "small2", "tie", "huge"))
        )
    )
    (source / "none.arc").touch()
    files = listing(spark, "a.arc", "deep/b.arc.gz", "a.arc", None, "none.arc")

    manifest = convert_archives(
        fail_first_task_attempt(files), str(source), str(target)
    )
    assert collect_rows(manifest, "source_path", "records", "revisits", "faults") == [
        ("a.arc", 5, 1, 0),
        ("deep/b.arc.gz", 5, 1, 0),
        ("none.arc", 0, 0, 0),
    ]
    records = read_warc(manifest, str(target))
    url = header("headers", "WARC-Target-URI")
    assert collect_rows(resolve_revisits(records, url)) == sorted(
        (f"http://{name}/", len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("revisit", "http://early/")
            if name in ("late", "tie")
            else ("response", None)
        )
        for name, payload in payloads.items()
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(shared).digest()).decode()
    header_columns = (
        header("headers", name)
        for name in ("warc-date", "WARC-Payload-Digest", "WARC-Refers-To-Date")
    )
    selected_records = records.filter(url.isin("http://late/", "ftp://a%20b"))
    assert collect_rows(
        selected_records, "record_type", length("payload"), *header_columns
    ) == [
        ("resource", 1000, "1996-11-04T14:21:03Z", digest, None),
        ("revisit", 0, "2001-02-03T04:05:06Z", digest, "1995-01-01T00:00:00Z"),
    ]
    assert records.select("record_id").distinct().count() == 10

    first_run_output = {path: path.read_bytes() for path in target.rglob("*.gz")}
    convert_archives(files, str(source), str(target))
    assert {
        path: path.read_bytes() for path in target.rglob("*") if path.is_file()
    } == first_run_output


def test_cli_converts_archives_recursively(spark, tmp_path):
    archive = description(1) + record("http://a.example/", HTTP_HEADER + b"." * 1000)
    (tmp_path / "in/1996").mkdir(parents=True)
    for name, content in {
        "a.ARC": archive,
        "1996/b.arc.gz": gzip.compress(archive),
        "a.arc.md5": b"other",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    main(
        ["convert_folder", "--data", f"{tmp_path}/in", "--output", f"{tmp_path}/out"],
        spark,
    )
    manifest = spark.read.parquet(f"{tmp_path}/out/manifest")
    assert collect_rows(manifest, "source_path", "records", "revisits") == [
        ("1996/b.arc.gz", 2, 0),
        ("a.ARC", 2, 1),
    ]
    assert read_warc(manifest, f"{tmp_path}/out/archives").count() == 4


def test_empty_input_returns_no_records_and_truncated_warc_raises(spark, tmp_path):
    manifest = convert_archives(listing(spark), str(tmp_path), str(tmp_path))
    assert resolve_revisits(
        read_warc(manifest, str(tmp_path)), col("record_id")
    ).isEmpty()
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 9\r\n\r\ncut"
    )
    with pytest.raises(PySparkException, match="cut short"):
        read_warc(listing(spark, "a.warc"), str(tmp_path)).count()

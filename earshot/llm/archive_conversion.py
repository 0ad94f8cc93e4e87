"""ARC to WARC conversion with payload deduplication.

Files are read twice to avoid shuffling payloads. The first pass computes digests to decide, across all files, which
captures become revisit records. The second pass writes the output. Record IDs and file names are deterministic and
writes are atomic, so a failed task or an entire job can safely be retried.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    octet_length,
    sha1,
    struct,
)

from earshot.functions.columns import ColumnOrName, as_column
from earshot.llm.arc import ArcReader, ArcRecord
from earshot.llm.batches import arrow_schema, records
from earshot.llm.joins import salted_join, with_group_min
from earshot.llm.warc import (
    header,
    format_sha1_digest,
    open_archive,
    split_http,
    write_record,
)
from earshot.sources import storage
from earshot.sources.files import (
    Folder,
    to_record_batches,
    list_files,
    repartition_files,
)
from earshot.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = "path string, number bigint, record_id string, url string, date string, http_head string, sha256 binary"
_MANIFEST_SCHEMA = "source_path string, path string, records bigint, revisits bigint, faults bigint, size_bytes bigint"


def convert_folder(
    spark: SparkSession, source_root: str, target_root: str
) -> DataFrame:
    """Recursively convert all .arc and .arc.gz files to WARC and return a manifest with one row per file."""
    files = list_files(spark, source_root).filter(
        col("path").rlike(r"(?i)\.arc(\.gz)?\z")
    )
    return convert_archives(files, source_root, target_root)


def convert_archives(
    files: DataFrame,
    source_root: str,
    target_root: str,
    order_by: ColumnOrName = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Eagerly convert each ARC file listed in ``path`` to WARC and return a manifest with one row per file.

    File headers become ``warcinfo`` records, HTTP captures ``response`` records, and the rest ``resource`` records.
    Complete HTTP captures with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by
    ``order_by`` remains a response and the others become ``revisit`` records that refer to it. ``order_by`` may
    reference ``url``, ``date`` and ``http_head``. Ties are broken by path and record number.

    ``faults`` counts skipped lines and truncations. Null and duplicate paths are ignored, and empty payloads get no
    special handling. Each task holds one record at a time, regardless of file size. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    spark = files.sparkSession
    source_root, target_root = (
        storage.qualify_path(spark, root) for root in (source_root, target_root)
    )
    paths = repartition_files(files.select("path").dropna()).distinct()

    sort_key = struct(
        as_column(order_by).alias("first"), "path", "number", "record_id", "url", "date"
    )
    captures = _read_dedup_candidates(paths, source_root, min_revisit_bytes).select(
        "sha256", sort_key.alias("rank")
    )
    grouped = with_group_min(materialize(captures, "captures"), ["sha256"], "rank")
    revisits = grouped.filter(col("rank.record_id") != col("leader.record_id")).select(
        "rank.path", "rank.number", "leader.record_id", "leader.url", "leader.date"
    )
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source = Folder(source_root)
        target = Folder(target_root)
        file_groups = groupby(records(batches), itemgetter("path"))
        yield from to_record_batches(
            (
                _convert_file(source, target, *group, compression_level)
                for group in file_groups
            ),
            schema,
        )

    # Each file's revisits end with a sentinel row (null number), so files without revisits are still converted.
    work_items = repartition_files(
        revisits.unionByName(paths, allowMissingColumns=True)
    )
    sorted_items = work_items.sortWithinPartitions("path", asc_nulls_last("number"))
    return materialize(
        sorted_items.mapInArrow(convert_partition, _MANIFEST_SCHEMA), "warc"
    )


def resolve_revisits(warc_records: DataFrame, page_id: Column) -> DataFrame:
    """Return the full payload size and SHA-1 of each response and revisit, plus the page each revisit ``refers_to``.

    Sizes and digests are computed from the stored payloads. They are null if a revisit's original response is missing.
    """
    pages = warc_records.filter(col("record_type").isin("response", "revisit")).select(
        page_id.alias("page_id"),
        "record_type",
        coalesce(header("headers", "WARC-Refers-To"), "record_id").alias("stored_in"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    pages = materialize(pages, "pages")
    responses, revisits = (
        pages.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = salted_join(
        revisits.drop("payload_bytes", "payload_digest"),
        originals,
        ["stored_in"],
        "page_id",
    )
    all_pages = responses.unionByName(resolved, allowMissingColumns=True)
    return all_pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_dedup_candidates(paths: DataFrame, root: str, min_bytes: int) -> DataFrame:
    """Return the metadata and payload digest of each capture eligible for deduplication."""
    schema = arrow_schema(_CAPTURES_SCHEMA)

    def index_file(path: str) -> Iterator[dict]:
        with open_archive(Folder(root), path) as stream:
            for record in ArcReader(stream):
                http_head, payload = split_http(record.content)
                if http_head and len(payload) >= min_bytes and not record.is_truncated:
                    metadata = (
                        path,
                        record.number,
                        *_get_record_identity(path, record),
                        http_head.decode("latin-1"),
                    )
                    yield dict(
                        zip(schema.names, (*metadata, hashlib.sha256(payload).digest()))
                    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(
            (
                capture
                for file in records(batches)
                for capture in index_file(file["path"])
            ),
            schema,
        )

    return paths.mapInArrow(index_partition, _CAPTURES_SCHEMA)


def _convert_file(
    source: Folder,
    target: Folder,
    path: str,
    revisits: Iterator[dict],
    compression_level: int,
) -> dict:
    counts = Counter(records=0, revisits=0, faults=0)

    def convert_records(reader: Iterable[ArcRecord]) -> Iterator[bytes]:
        next_revisit = next(revisits)
        for record in reader:
            original = None
            if record.number == next_revisit["number"]:
                original = next_revisit
                next_revisit = next(revisits)
            counts["records"] += 1
            counts["revisits"] += original is not None
            counts["faults"] += record.is_truncated
            yield write_record(
                *_to_warc_record(path, record, original), compression_level
            )

    with open_archive(source, path) as stream:
        reader = ArcReader(stream)
        size_bytes, _ = target.write(_warc_path(path), convert_records(reader))
    counts["faults"] += reader.faults
    return {
        "source_path": path,
        "path": _warc_path(path),
        "size_bytes": size_bytes,
        **counts,
    }


def _warc_path(path: str) -> str:
    # Keep the original extension so the outputs for a.arc and a.arc.gz do not collide.
    return f"{path}.warc.gz"


def _get_record_identity(path: str, record: ArcRecord) -> tuple[str, str, str]:
    """Return the WARC record ID, target URI and date for an ARC record."""
    url = re.sub(r"[ \t]", "%20", record.fields["url"])
    date = record.date.isoformat().replace("+00:00", "Z")
    return (
        f"<{uuid5(NAMESPACE_URL, f'arc:{path}#{record.number} {date} {url}').urn}>",
        url,
        date,
    )


def _to_warc_record(
    path: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    record_id, url, date = _get_record_identity(path, record)
    headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    if record.describes_file:
        warcinfo = f"format: WARC File Format 1.1\r\ndescription: Converted from ARC version {record.version}\r\n"
        filename = _warc_path(path).rpartition("/")[2]
        return {
            **headers,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }, warcinfo.encode()

    populated_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in ("-", "0", "0.0.0.0", "no-type")
    }
    http_head, payload = split_http(record.content)
    headers |= {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": url,
        "WARC-IP-Address": populated_fields.get("ip"),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "ARC-Checksum": populated_fields.get("checksum"),
        "ARC-Location": populated_fields.get("location"),
        "Content-Type": (
            "application/http; msgtype=response"
            if http_head
            else populated_fields.get("content_type")
        ),
    }
    if original is None:
        return headers, record.content
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return headers, http_head

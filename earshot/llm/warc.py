"""Write WARC 1.1 records (ISO 28500) and read WARC files into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, regexp_extract

from earshot.llm.batches import SLICE_BYTES, SLICE_ROWS, arrow_schema, records
from earshot.sources import storage
from earshot.sources.files import Folder, repartition_files

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_RECORDS_SCHEMA = "path string, record_type string, record_id string, headers string, http_head string, payload binary"


@contextmanager
def open_archive(folder: Folder, path: str) -> Iterator[BinaryIO]:
    """Open an uncompressed or multi-member gzip file, detecting compression by magic bytes rather than extension."""
    with folder.open(path) as file:
        yield (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    end = separator.end() if separator else len(block)
    return block[:end], block[end:]


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member, adding its length and block digest. Empty headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value
    )
    head = "\r\n".join(["WARC/1.1", *lines, "", ""])
    return gzip.compress(
        head.encode() + block + b"\r\n\r\n", compression_level, mtime=0
    )


def header(headers: str, name: str) -> Column:
    """Extract the named field's value from a column of header lines, or null if it is missing or empty."""
    return nullif(
        regexp_extract(headers, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def read_warc(files: DataFrame, root: str) -> DataFrame:
    """Read the WARC records of each ``path`` in ``files``, relative to ``root``. Corrupt files raise an error.

    Each row has the ``record_type``, the ``record_id``, all WARC ``headers``, the ``http_head`` and the ``payload``.
    """
    root, schema = storage.qualify_path(files.sparkSession, root), arrow_schema(
        _RECORDS_SCHEMA
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in records(batches):
            with open_archive(Folder(root), file["path"]) as stream:
                for record in _read_records(stream):
                    rows.append((file["path"], *record))
                    buffered_bytes += len(record[-1])
                    if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return (
        repartition_files(files.select("path").dropna())
        .distinct()
        .mapInArrow(process_partition, _RECORDS_SCHEMA)
    )


def _read_records(stream: BinaryIO) -> Iterator[tuple]:
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {first_line[:40]!r}")
        headers = b"".join([first_line, *takewhile(bytes.strip, stream)]).decode(
            errors="replace"
        )
        lines = (line.partition(":") for line in headers.split("\n"))
        fields = {name.lower(): value.strip() for name, _, value in lines}
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"The WARC record {fields['warc-record-id']} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        yield fields["warc-type"], fields["warc-record-id"], headers, head.decode(
            "latin-1"
        ), payload

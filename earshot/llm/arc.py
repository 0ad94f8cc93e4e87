"""Reader for ARC files, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record consists of a header line ending in the content length, followed by the content. The first record is the
file header. Its content starts with the ARC version, which determines the fields of subsequent header lines.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

_READ_BYTES = 16 * 1024**2

# Old crawlers left unescaped spaces in URLs and content types, so the pattern is anchored on the date field.
_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip>[^ ]+) (?P<date>\d{12,17}) (?P<content_type>.*?) "
)
_HEADER_LINES = {
    1: re.compile(_HEADER_PREFIX + r"(?P<length>\d{1,18})", re.ASCII),
    2: re.compile(
        _HEADER_PREFIX
        + r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>.+?) (?P<offset>\d+|-) \S+ (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
_VERSION = re.compile(rb"(\d+) \d+ ")


class ArcRecord(NamedTuple):
    """An ARC record. ``number`` is its zero-based index in the file and ``fields`` holds the parsed header line."""

    number: int
    version: int
    fields: dict[str, str]
    date: datetime
    content: bytes
    describes_file: bool

    @property
    def is_truncated(self) -> bool:
        return len(self.content) < int(self.fields["length"])


class ArcReader:
    """Streaming ARC reader that holds one record in memory at a time.

    Malformed lines are skipped until the next valid header, and a decompression error stops iteration. Both are counted
    in ``faults``. A record truncated by the end of the file is returned with its partial content.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.faults = 0
        self._stream = stream

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, BadGzipFile, zlib.error):
            self.faults += 1

    def _records(self) -> Iterator[ArcRecord]:
        version, record_number = 1, 0
        for raw_line in filter(bytes.strip, self._stream):
            line = raw_line.rstrip(b"\r\n").decode(errors="replace")
            is_filedesc = line.startswith("filedesc:")
            header = _HEADER_LINES[1 if is_filedesc else version].fullmatch(line)
            date = header and _parse_date(header["date"])
            if not date:
                self.faults += 1
                continue
            content = self._read(int(header["length"]))
            version_match = _VERSION.match(content) if is_filedesc else None
            if version_match:
                version = int(version_match[1])
                if version not in _HEADER_LINES:
                    raise ValueError(f"Unknown ARC version {version}")
            yield ArcRecord(
                record_number,
                version,
                header.groupdict(),
                date,
                content,
                version_match is not None,
            )
            record_number += 1

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
        content = bytearray()
        while len(content) < length and (
            chunk := self._stream.read(min(length - len(content), _READ_BYTES))
        ):
            content += chunk
        return bytes(content)


def _parse_date(digits: str) -> datetime | None:
    """Parse ``YYYYMMDDhhmmss`` as UTC, or return None if invalid. Some crawlers omit seconds or add fractions."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}Z")
    except ValueError:
        return None

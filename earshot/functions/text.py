"""Text functions. Whitespace and case handling follow Unicode; punctuation is ASCII only."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

from earshot.functions.columns import ColumnOrName, as_column

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_TOKEN = rf"[^\p{{IsWhite_Space}}\p{{Punct}}]{_NON_WHITESPACE}*(?<!\p{{Punct}})"


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~coalesce(as_column(text).rlike(_NON_WHITESPACE), lit(False))


def is_filled(text: ColumnOrName) -> Column:
    """Return true for text that is neither null nor empty. Whitespace counts as content."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slugify(name: ColumnOrName) -> Column:
    """Convert a display name to an id: ``' Zelphi  Buds'`` becomes ``'zelphi_buds'``."""
    return lower(
        array_join(regexp_extract_all(name, lit(f"{_NON_WHITESPACE}+"), 0), "_")
    )


def query_hash(keyword: ColumnOrName) -> Column:
    """Return the eight-digit SHA-256 hex prefix that identifies a keyword in directory and topic names."""
    return substring(sha2(keyword, 256), 1, 8)


def short_digest(*texts: ColumnOrName) -> Column:
    """Hash string columns into a 16-byte digest. Nulls and empty strings hash differently."""
    return unhex(substring(sha2(to_json(array(*texts)), 256), 1, 32))


def tokens(text: ColumnOrName) -> Column:
    """Split on whitespace, strip leading and trailing punctuation from each token, and drop empty tokens."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def link_host(link: ColumnOrName) -> Column:
    """Extract a URL's lowercase host, or null if the URL has no ``://``. The rest of the URL may be malformed."""
    link = as_column(link)
    return when(link.contains("://"), lower(regexp_extract(link, "://([^/:?#]*)", 1)))

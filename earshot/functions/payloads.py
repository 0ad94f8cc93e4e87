"""Parsing and serialization of JSON response bodies and messages."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    size,
    struct,
    to_json,
    when,
)

from earshot.functions.columns import ColumnOrName, bind_once
from earshot.functions.times import ISO_OUTPUT

JSON_OUTPUT = {"ignoreNullFields": "false", **ISO_OUTPUT}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
    "timeZone": "UTC",
}

# Randomized field name, so input payloads cannot spoof it.
_SENTINEL = f"mark_{secrets.token_hex(8)}"


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse text into a struct of ``fields``, returning null unless the text is exactly one JSON object.

    On its own, ``from_json`` returns partial results for truncated input and ignores content after the closing brace.
    The text is therefore parsed as the first element of a two-element array that must end with a sentinel. Input that
    closes the array early can neither forge the sentinel nor reopen the array. Type mismatches also populate the
    corrupt record column, so only flagged rows get a second, syntax-only check and keep their other fields if it passes.
    """
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, trouble string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = json_array_length(concat(lit("["), text, lit("]"))) == 1

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = (
            (size(items) == 2)
            & get(items, 1)[_SENTINEL]
            & (parsed["trouble"].isNull() | is_well_formed)
        )
        return when(is_valid, items[0].dropFields(_SENTINEL))

    return bind_once(envelope, unwrap)


def to_object(*fields: ColumnOrName) -> Column:
    """Serialize columns as a single-line JSON object, preserving null fields and microsecond precision."""
    return to_json(struct(*fields), JSON_OUTPUT)

"""JSON parsing that accepts exactly one complete, standard JSON value.

``from_json`` alone stops after the first value and returns partial results for malformed input.
This module wraps the text as the first element of an array, followed by a required sentinel, so
truncated input and trailing content are rejected. The sentinel contains a hash of the text, so the
input cannot spoof it. For duplicate keys, the last value is used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when, xxhash64

from receiptlens.functions.binding import let

_SENTINEL_KEY = "end_of_framed_text"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _build_sentinel(text: Column) -> Column:
    return concat(lit(f'{{"{_SENTINEL_KEY}":"'), _checksum(text), lit('"}'))


def _parse_framed(
    text: Column, item_type: str, result_fn: Callable[..., Column]
) -> Column:
    """Return ``result_fn(text, value, next_item)``, or null if the framed JSON is malformed."""

    def parse(text: Column) -> Column:
        framed = concat(
            lit('{"items":['), text, lit(","), _build_sentinel(text), lit("]}")
        )
        return let(
            from_json(framed, f"items array<{item_type}>, error string", _OPTIONS),
            lambda parsed: when(
                parsed["error"].isNull(),
                result_fn(text, get(parsed["items"], 0), get(parsed["items"], 1)),
            ),
        )

    return let(text, parse)


def is_json(text: Column) -> Column:
    """Return whether the text is one complete JSON value of any type. Never null."""
    is_complete = _parse_framed(
        text, "string", lambda text, _, next_item: next_item == _build_sentinel(text)
    )
    return is_complete.eqNullSafe(True)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object using ``fields_ddl``; return null for other input or a schema mismatch.

    A ``string`` field accepts any value; non-string values are returned as JSON text.
    """
    return _parse_framed(
        text,
        f"struct<{fields_ddl}, {_SENTINEL_KEY} string>",
        lambda text, value, next_item: when(
            next_item[_SENTINEL_KEY] == _checksum(text), value
        ),
    )


def member(text: Column, key: str, data_type: str) -> Column:
    """Extract ``key`` from a JSON object known to be valid; return null on a type mismatch."""
    return from_json(text, f"`{key}` {data_type}")[key]


def child_object(text: Column, key: str) -> Column:
    """Return the object under ``key`` as JSON text, or null if absent or ``text`` is malformed."""
    # Parsed as a string, an object looks like a JSON-encoded string. Only objects parse as structs.
    parses_as_struct = member(text, key, "struct<any_member string>").isNotNull()
    return let(
        parse_object(text, f"`{key}` string")[key],
        lambda child: when(child.startswith("{") & parses_as_struct, child),
    )

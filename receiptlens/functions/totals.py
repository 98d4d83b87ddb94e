"""Extract the grand total from an annotation and normalize it.

Amounts are digit strings in whole currency units and are compared as strings, so amounts of any
length stay exact and leading zeros are significant.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, regexp_replace, when

from receiptlens.functions.binding import let
from receiptlens.functions.strict_json import child_object, member, parse_object
from receiptlens.functions.text import remove_separators

# JSON path from the annotation root to the grand total.
TOTAL_PATH = ("gt_parse", "total", "total_price")

SIMPLE_RULES = ("separators", "dot_cents")

_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def raw_total(annotation: Column, path: Sequence[str] = TOTAL_PATH) -> Column:
    """Return the annotated total verbatim, or null if it is missing or the annotation is malformed.

    For an array, the first element is used. Non-string values are returned as JSON text.
    """
    *parents, leaf = path
    # Quote numbers first, since Spark's parser would turn 25000.50 into 25000.5.
    number_pattern = rf'("{re.escape(leaf)}"\s*:\s*(?:\[\s*)?)({_JSON_NUMBER})'
    annotation = regexp_replace(annotation, number_pattern, '$1"$2"')
    fields_ddl = f"`{leaf}` string"
    for key in reversed(parents):
        fields_ddl = f"`{key}` struct<{fields_ddl}>"
    # One parse handles nearly every annotation. Arrays and null results are re-parsed key by key.
    fast_path = reduce(
        lambda value, key: value[key], path, parse_object(annotation, fields_ddl)
    )
    fallback = let(
        reduce(child_object, parents, annotation),
        lambda parent: _get_first_value(parent, leaf),
    )
    return let(
        fast_path, lambda value: when(~value.startswith("["), value).otherwise(fallback)
    )


def _get_first_value(parent: Column, key: str) -> Column:
    text = member(parent, key, "string")
    items = member(parent, key, "array<string>")
    return when(text.startswith("[") & items.isNotNull(), get(items, 0)).otherwise(text)


def normalize_total(raw: Column) -> Column:
    """Normalize a raw amount to a digit string in whole units, or null if no digits remain.

    A trailing separator with exactly two digits is treated as cents and removed. Letters and signs
    are dropped: ``Rp 25.000,50`` becomes ``25000`` and ``12.5`` becomes ``125``.
    """
    amount = regexp_replace(raw, "[^0-9.,]+", "")
    return nullif(regexp_replace(amount, r"[.,][0-9]{2}\z|[.,]", ""), lit(""))


def normalize_total_variants(raw: Column, mode: str) -> Column:
    """Normalize a raw amount with one of two simpler rules, both of which keep letters.

    ``separators`` only removes commas and periods. ``dot_cents`` first strips surrounding
    whitespace and, for a purely numeric amount, cents that follow a period.
    """
    if mode == "separators":
        return remove_separators(raw)
    if mode == "dot_cents":
        stripped = regexp_replace(raw, _OUTER_WHITE_SPACE, "")
        return remove_separators(
            regexp_replace(stripped, r"^([0-9.,]+)\.[0-9]{2}\z", "$1")
        )
    raise ValueError(f"mode must be one of {SIMPLE_RULES}, not {mode!r}")

"""Column expressions for OCR text: word checks, digit extraction and word shape."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

# Words with OCR confidence below this threshold are flagged, never dropped.
LOW_CONFIDENCE = 0.5

# Thousands and decimal separators, and a regex for text that consists only of an amount.
SEPARATORS = ".,"
PRICE_PATTERN = r"^[0-9][0-9.,]*\z"


def is_word(text: Column) -> Column:
    """Return whether the trimmed text is non-empty. Tabs and non-breaking spaces aren't trimmed."""
    return trim(text) != ""


def has_digit(text: Column) -> Column:
    """Return whether the text contains an ASCII digit."""
    return text.rlike("[0-9]")


def ocr_digits(text: Column) -> Column:
    """Return the text's ASCII digits in order, or an empty string if it has none."""
    return regexp_replace(text, "[^0-9]+", "")


def remove_separators(text: Column) -> Column:
    """Remove commas and periods from the text."""
    return translate(text, SEPARATORS, "")


def is_price_like(text: Column) -> Column:
    """Return whether the whole text is a digit followed only by digits, commas and periods."""
    return text.rlike(PRICE_PATTERN)


def price_tokens(text: Column) -> dict[str, Column]:
    """Return the columns ``is_price_like`` and ``price_num`` (the digits of price-like text)."""
    price_like = is_price_like(text)
    return {
        "is_price_like": price_like,
        "price_num": when(price_like, remove_separators(text)),
    }


def amount_sort_key(digits: Column) -> Column:
    """Return a key that sorts digit strings of any length numerically, or null for empty input."""
    significant = ltrim(digits, lit("0"))
    return when(
        digits != "",
        struct(octet_length(significant).alias("length"), significant.alias("digits")),
    )


def text_shape(text: Column) -> Column:
    """Replace digits with 9 and ASCII letters with A: ``Rp 7.500`` becomes ``AA 9.999``."""
    return translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "A" * len(string.ascii_letters),
    )


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)

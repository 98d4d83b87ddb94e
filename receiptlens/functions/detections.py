"""Array expressions over a receipt's OCR detections, evaluated per row without a shuffle.

Detections are passed as parallel arrays, such as ``texts`` and ``confs``. This lets column pruning
read only the arrays in use and skip the boxes, which account for most of the bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    exists,
    lit,
    octet_length,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
)

from receiptlens.functions.boxes import quad_to_bbox
from receiptlens.functions.text import LOW_CONFIDENCE, has_digit, is_word, ocr_digits


def zip_fields(**arrays: Column) -> Column:
    """Zip parallel arrays into an array of structs, with fields named after the arguments."""
    return arrays_zip(*(values.alias(name) for name, values in arrays.items()))


def extract_words(texts: Column, **fields: Column) -> Column:
    """Return words in reading order, with original ``pos``, trimmed ``text`` and ``fields``."""
    indexed = transform(
        zip_fields(text=texts, **fields),
        lambda detection, pos: struct(
            pos.alias("pos"),
            trim(detection["text"]).alias("text"),
            *(detection[name].alias(name) for name in fields),
        ),
    )
    return F.filter(indexed, lambda word: word["text"] != "")


def extract_words_with_boxes(ocr: Column, **fields: Column) -> Column:
    """Apply :func:`extract_words` to detections, adding each word's bounding box as ``rect``."""
    return extract_words(
        ocr["text"], rect=transform(ocr["box"], quad_to_bbox), **fields
    )


def list_length(items: Column) -> Column:
    """Return the length of an array, or 0 for null."""
    return coalesce(array_size(items), lit(0))


def word_count(texts: Column) -> Column:
    """Count the words in ``texts``."""
    return list_length(F.filter(texts, is_word))


def word_confidences(texts: Column, confs: Column) -> Column:
    """Return the confidence score of each word, preserving nulls."""
    detections = zip_fields(text=texts, conf=confs)
    return F.filter(detections, lambda detection: is_word(detection["text"]))["conf"]


def low_confidence_count(
    confidences: Column, threshold: float = LOW_CONFIDENCE
) -> Column:
    """Count the confidence scores strictly below ``threshold``, ignoring nulls."""
    return list_length(F.filter(confidences, lambda conf: conf < threshold))


def has_digits(texts: Column) -> Column:
    """Return whether any text contains a digit. Never null."""
    return coalesce(exists(texts, has_digit), lit(False))


def digit_strings(texts: Column) -> Column:
    """Extract the digits of each text that has any, preserving order and duplicates."""
    return F.filter(transform(texts, ocr_digits), lambda digits: digits != "")


def matches_total(text: Column, total: Column) -> Column:
    """Return whether the text's digits equal the total."""
    return _may_contain_total(text, total) & (ocr_digits(text) == total)


def any_matches_total(texts: Column, total: Column) -> Column:
    """Return whether any text's digits equal the total. Never null."""
    return coalesce(exists(texts, lambda text: matches_total(text, total)), lit(False))


def any_contains_total(texts: Column, total: Column) -> Column:
    """Return whether any single text's digits contain the total. Never null."""
    found = exists(
        texts,
        lambda text: _may_contain_total(text, total) & ocr_digits(text).contains(total),
    )
    return coalesce(found, lit(False))


def _may_contain_total(text: Column, total: Column) -> Column:
    """Return a cheap prefilter with no false negatives, so most words skip the regex."""
    return (octet_length(text) >= octet_length(total)) & text.contains(
        substring(total, 1, 1)
    )


def find_fragment_runs(digits: Column, total: Column) -> Column:
    """Find all runs of two or more adjacent, non-empty ``digits`` that concatenate to the total.

    Each run is a struct of zero-based ``start`` and ``length``. Every entry adds at least one
    digit, so no run is longer than the total and the cost is linear in the number of entries.
    """

    def consume_fragment(acc: Column, fragment: Column) -> Column:
        rest = acc["rest"]
        next_acc = struct(
            substr(rest, F.length(fragment) + 1).alias("rest"),
            (acc["used"] + 1).alias("used"),
        )
        return when(rest == "", acc).when(
            (fragment != "") & rest.startswith(fragment), next_acc
        )

    def match_run_at(fragment: Column, start: Column) -> Column:
        length = aggregate(
            F.slice(digits, start + 1, F.length(total)),
            struct(total.alias("rest"), lit(0).alias("used")),
            consume_fragment,
            lambda acc: when(acc["rest"] == "", acc["used"]),
        )
        is_prefix = (fragment != "") & total.startswith(fragment)
        return struct(start.alias("start"), when(is_prefix, length).alias("length"))

    return F.filter(transform(digits, match_run_at), lambda run: run["length"] >= 2)

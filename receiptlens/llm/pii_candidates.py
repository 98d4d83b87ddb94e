"""Generate candidate PII spans and their features using only DataFrame functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    conv,
    get,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from receiptlens.functions.binding import with_column_once

DOCUMENT_KEY = ["doc_id", "version"]
KINDS = ("email", "ip", "card", "phone", "national_id", "iban")

_CONTEXT_CHARS = 32


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _is_ip(span: Column) -> Column:
    return span.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(_extract_digits(span)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return when(
        length(_extract_digits(span)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


def _is_ipv6(span: Column) -> Column:
    return span.rlike("^(?:[^:]+:){7}[^:]+$|^[^:]{4}:(?:[^:]+:)*:[^:]+(?::[^:]+)*$")


def _is_national_id(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|0000$")


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 after moving the first four characters to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    Valid matches from a base generator are always treated as PII.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda span: lit(True)
    is_base: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, is_base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card, is_base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, is_base=True),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){1,7}+(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"(?![0-9])",
        _is_phone,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_national_id,
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
)

# Context keywords shortly before a span that make it more or less likely to be PII.
_POSITIVE_CUES = "e-?mail|contact|ip|address|host|card|visa|phone|tel|call|fax|mobile|ssn|iban|account"
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|isbn|serial|sku|part|ref|section|total"
)

FEATURES = (
    "generator",
    "is_valid",
    "length",
    "digits",
    "letters",
    "groups",
    "distinct_digits",
    "has_brackets",
    "is_glued",
    "is_in_number",
    "cue_for",
    "cue_against",
)


def generate_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return one row of FEATURES per candidate in ``texts`` (``doc_id``, ``version``, ``text``).

    Each row also has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``is_base``.
    Candidates from different generators may overlap. The matched text itself is not returned.
    """

    def extract_matches(generator: CandidateGenerator) -> Column:
        spans = regexp_extract_all("line", lit(generator.pattern), 0)
        return struct(spans.alias("spans"), lit(generator.pattern).alias("pattern"))

    exploded = _extract_candidate_lines(texts).select(
        "*",
        posexplode(array(*map(extract_matches, GENERATORS))).alias(
            "generator", "found"
        ),
    )
    # Spark does not return match offsets, so derive them from the lengths of the gaps in between.
    gaps = split("line", col("found.pattern"), -1)
    matched = with_column_once(exploded.where(size("found.spans") > 0), "gaps", gaps)

    def with_context(span: Column, index: Column) -> Column:
        before = get("gaps", index)
        after = get("gaps", index + 1)
        return struct(
            index.alias("place"),
            span.alias("span"),
            (length(before) + length(span)).alias("advance"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(after, lit(_CONTEXT_CHARS)).alias("after"),
        )

    spans = matched.select(
        *DOCUMENT_KEY,
        "line_start",
        "generator",
        inline(transform("found.spans", with_context)),
    )
    line_window = Window.partitionBy(*DOCUMENT_KEY, "line_start", "generator").orderBy(
        "place"
    )
    with_offsets = spans.withColumn(
        "end", col("line_start") + F.sum("advance").over(line_window)
    )
    return _compute_span_features(with_offsets)


def _extract_candidate_lines(texts: DataFrame) -> DataFrame:
    """Return the lines that could contain a match, with their start offsets.

    Every match contains a digit, ``@``, ``:``, ``[`` or ``(``. Each text is split into segments
    ending in a line with one of these, and only that line and the segment length are shuffled.
    Rows are deduplicated before that shuffle, and the window functions reuse its partitioning.
    """

    def summarize_segment(segment: Column) -> Column:
        line = substring_index(segment, "\n", -1)
        return struct(length(segment).alias("length"), line.alias("line"))

    segments = regexp_extract_all("text", lit(r"[^0-9@:\[(]*+[^\n]*+"), 0)
    summaries = F.filter(
        transform(segments, summarize_segment), lambda x: x.line.rlike(r"[0-9@:\[(]")
    )
    deduplicated = texts.select(*DOCUMENT_KEY, summaries.alias("tiles")).dropDuplicates(
        DOCUMENT_KEY
    )
    lines = deduplicated.select(
        *DOCUMENT_KEY, posexplode("tiles").alias("place", "tile")
    )
    end = F.sum("tile.length").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("place"))
    return lines.select(
        *DOCUMENT_KEY, "tile.line", (end - length("tile.line")).alias("line_start")
    )


def _compute_span_features(spans: DataFrame) -> DataFrame:
    span = col("span")
    before = col("before")
    after = col("after")
    generator_idx = col("generator")
    checks = (
        when(generator_idx == i, gen.is_valid(span)) for i, gen in enumerate(GENERATORS)
    )

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{cues})\b\W*+(?:\w++\W*+){{0,2}}$")

    features = {
        "length": length(span),
        "digits": length(_extract_digits(span)),
        "letters": regexp_count(span, lit("[A-Za-z]")),
        "groups": regexp_count(span, lit("[A-Za-z0-9]+")),
        "distinct_digits": sum(
            span.contains(digit).cast("int") for digit in "0123456789"
        ),
        "has_brackets": span.rlike(r"[+(\[]"),
        "is_glued": before.rlike(r"[A-Za-z]\z") | after.rlike("^[A-Za-z]"),
        "is_in_number": before.rlike(r"[0-9][.,/-]\z") | after.rlike("^[.,/-][0-9]"),
        "cue_for": is_preceded_by(_POSITIVE_CUES),
        "cue_against": is_preceded_by(_NEGATIVE_CUES),
    }
    return spans.withColumn("is_valid", coalesce(*checks)).select(
        *DOCUMENT_KEY,
        lit([gen.kind for gen in GENERATORS])[generator_idx].alias("kind"),
        (col("end") - length(span)).alias("start"),
        "end",
        (
            lit([gen.is_base for gen in GENERATORS])[generator_idx] & col("is_valid")
        ).alias("is_base"),
        "generator",
        "is_valid",
        *(value.alias(name) for name, value in features.items()),
    )

"""Example-based and property-based tests for the column functions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct, transform

from receiptlens.functions import boxes, detections, labels, text, totals
from receiptlens.functions.strict_json import is_json
from tests import brute_force
from tests.helpers import annotation, evaluate

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def lists_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def check(spark, column_fn, input_type, cases):
    inputs, expected = zip(*cases)
    assert evaluate(spark, column_fn, input_type, inputs) == list(expected)


def test_normalize_total(spark):
    cases = [
        ("75,000", "75000"),
        ("75.000", "75000"),
        ("Rp. 1.250.000", "1250000"),
        ("25,000.00", "25000"),
        ("25.000,50", "25000"),
        ("25.000,-", "25000"),
        (" 9 500 ", "9500"),
        ("12.5", "125"),
        ("0.99", "0"),
        ("007", "007"),
        ("-5,000", "5000"),
        ("12.50.", "1250"),
        ("12.50\n", "12"),
        ("Rp.50", None),
        ("FREE", None),
        ("２５", None),
        ("", None),
        (None, None),
    ]
    check(spark, totals.normalize_total, "string", cases)


def test_normalize_total_variants(spark):
    def apply_simple_rules(raw):
        return array(
            *(
                totals.normalize_total_variants(raw, mode)
                for mode in totals.SIMPLE_RULES
            )
        )

    cases = [
        ("25,000.00", ["2500000", "25000"]),
        ("25.000,50", ["2500050", "2500050"]),
        ("Rp 9,500.00", ["Rp 950000", "Rp 950000"]),
        ("\t1.00 ", ["\t100 ", "1"]),
        (".50", ["50", "50"]),
        (",.50", ["50", ""]),
    ]
    check(spark, apply_simple_rules, "string", cases)
    with pytest.raises(ValueError, match="mode"):
        totals.normalize_total_variants(lit(""), "nearest")


def test_raw_total(spark):
    cases = [
        (annotation("1,500"), "1,500"),
        (annotation(["7", "8"]), "7"),
        (annotation('["7"]'), '["7"]'),
        (annotation(25000), "25000"),
        (annotation(25000.0), "25000.0"),
        (annotation(10**40), str(10**40)),
        (annotation([]), None),
        (annotation([None]), None),
        (annotation(None), None),
        (annotation("5")[:-1], None),
        (annotation("5") + "]", None),
        ('{"gt_parse": {"total": {"total_price": "4", "total_price": "5"}}}', "5"),
        ('{"gt_parse": {"total": ["5"]}}', None),
        (None, None),
    ]
    check(spark, totals.raw_total, "string", cases)


def test_decimal_total_keeps_raw_text_and_normalizes_without_cents(spark):
    def extract_and_normalize(value):
        return array(
            totals.raw_total(value), totals.normalize_total(totals.raw_total(value))
        )

    cases = [
        ("25000.50", ["25000.50", "25000"]),
        ("25000.00", ["25000.00", "25000"]),
        ("12345678.25", ["12345678.25", "12345678"]),
        ("[ 7.10, 8]", ["7.10", "7"]),
        ("-1e3", ["-1e3", "13"]),
        ("01.50", [None, None]),
        ("1.", [None, None]),
    ]
    json_cases = [
        (annotation(0).replace("0", number), expected) for number, expected in cases
    ]
    check(spark, extract_and_normalize, "string", json_cases)


def test_raw_total_supports_custom_json_path(spark):
    cases = [('{"sum": "3"}', "3"), ('{"sum": [4]}', "4"), ("{}", None)]
    check(spark, lambda value: totals.raw_total(value, ["sum"]), "string", cases)


def test_is_json_accepts_only_single_well_formed_value(spark):
    valid = ["1", "null", '"a"', "[]", ' {"a": [1, {}]}\n']
    invalid = [
        None,
        "",
        "1 2",
        "1,2",
        "[1",
        "1]",
        '{"a": 1,}',
        "{'a': 1}",
        "NaN",
        '"a\tb"',
        "01",
    ]
    assert evaluate(spark, is_json, "string", valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_word_digit_and_price_parsing(spark):
    def parse_token(value):
        fields = (
            text.is_word(value),
            text.ocr_digits(value),
            *text.price_tokens(value).values(),
        )
        return struct(*fields)

    cases = [
        ("25,000.00", (True, "2500000", True, "2500000")),
        ("007.", (True, "007", True, "007")),
        ("Rp 25.000", (True, "25000", False, None)),
        (",5", (True, "5", False, None)),
        ("12\n", (True, "12", False, None)),
        ("٢٥", (True, "", False, None)),
        ("\t", (True, "", False, None)),
        ("  ", (False, "", False, None)),
    ]
    check(spark, parse_token, "string", cases)


def test_text_shape_and_ascii_upper_preserve_non_ascii(spark):
    assert evaluate(spark, text.text_shape, "string", ["Rp 7.500 é２"]) == [
        "AA 9.999 é２"
    ]
    assert evaluate(spark, text.ascii_upper, "string", ["café ß"]) == ["CAFé ß"]


def test_quad_to_bbox(spark):
    cases = [
        ([[12, 20], [110, 18], [112, 44], [10, 46]], [10, 18, 112, 46]),
        ([[12, 20], [110, 18], [112, 44]], None),
        ([[12, 20], [110, 18], [112, None], [10, 46]], None),
        ([[12, 20, 1], [110], [112, 44], [10, 46]], None),
        ([], None),
        (None, None),
    ]
    check(spark, boxes.quad_to_bbox, "array<array<double>>", cases)


@pytest.mark.parametrize(
    ("rect", "size", "clamped", "unclamped"),
    [
        ([10, 18, 112, 46], (600, 800), [16, 22, 186, 57], [16, 22, 186, 57]),
        ([-5, 0, 630, 800], (600, 800), [0, 0, 1000, 1000], [-8, 0, 1050, 1000]),
        (
            [61, 0, 61, 1e300],
            (122, 1),
            [500, 0, 500, 1000],
            [500, 0, 500, 2**63 - 1024],
        ),
        ([1, 1, 2, 2], (0, 5), None, None),
        ([1, 1, 2, 2], (5, None), None, None),
        (None, (5, 5), None, None),
    ],
)
def test_scale_bbox(spark, rect, size, clamped, unclamped):
    width, height = (lit(value).cast("int") for value in size)

    def scale_with_and_without_clamp(bbox):
        return struct(
            *(boxes.scale_bbox(bbox, width, height, clamp) for clamp in (True, False))
        )

    assert evaluate(spark, scale_with_and_without_clamp, "array<double>", [rect]) == [
        (clamped, unclamped)
    ]


def test_label_ids_and_names_are_inverse(spark):
    names = ["OTHER", "TOTAL", "total", None]
    assert evaluate(spark, labels.label_ids, "string", names) == [0, 1, None, None]
    assert evaluate(spark, labels.label_names, "int", [0, 1, 2, -100]) == [
        *names[:2],
        None,
        None,
    ]


@hypothesis_settings
@given(lists_of(st.text("0123456789.,Rp -\n２", max_size=10)))
def test_normalized_total_is_null_or_digit_prefix(spark, raw_totals):
    for raw, total in zip(
        raw_totals, evaluate(spark, totals.normalize_total, "string", raw_totals)
    ):
        assert total is None or re.fullmatch("[0-9]+", total)
        assert (total or "") in (brute_force.digits(raw), brute_force.digits(raw)[:-2])


@hypothesis_settings
@given(
    lists_of(
        st.lists(st.text("0123456789", min_size=1, max_size=45), min_size=2, max_size=2)
    )
)
def test_amounts_of_any_length_compare_numerically(spark, pairs):
    def is_less(pair):
        return text.amount_sort_key(pair[0]) < text.amount_sort_key(pair[1])

    assert evaluate(spark, is_less, "array<string>", pairs) == [
        int(a) < int(b) for a, b in pairs
    ]


@hypothesis_settings
@given(
    lists_of(
        st.tuples(
            st.text("01", min_size=1, max_size=4), st.lists(st.text("01,x", max_size=4))
        )
    )
)
def test_total_matching_agrees_with_brute_force(spark, receipts):
    def match_total(receipt):
        texts, total = receipt["texts"], receipt["total"]
        runs = detections.find_fragment_runs(transform(texts, text.ocr_digits), total)
        return struct(
            detections.any_matches_total(texts, total),
            detections.any_contains_total(texts, total),
            runs,
        )

    results = evaluate(
        spark, match_total, "struct<total string, texts array<string>>", receipts
    )
    for (total, texts), (has_exact_match, has_substring_match, runs) in zip(
        receipts, results
    ):
        digit_strings = list(map(brute_force.digits, texts))
        assert has_exact_match == (total in digit_strings)
        assert has_substring_match == any(total in digits for digits in digit_strings)
        assert runs == brute_force.find_fragment_spans(digit_strings, total)

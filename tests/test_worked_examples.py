"""Test queries on small synthetic receipt datasets against manually calculated results."""

import pytest

from receiptlens.operators.scoring import build_linear_tagger
from receiptlens.queries import get_query_catalog
from tests.helpers import (
    assert_same_rows,
    at,
    body,
    box,
    make_image_record,
    make_ocr_record,
    collect_rows,
    table,
    word,
    write,
    write_tables,
)

QUERIES = get_query_catalog()


def make_detections(*words):
    return [{"box": box(), "text": text, "conf": conf} for text, conf in words]


TABLES = {
    "ocr_records": [
        make_ocr_record(
            0,
            "Rp 7.500",
            store_id=1,
            ocr=make_detections(("SUM", 0.875), (" ", 0.1), (" 7,500", 0.25)),
        ),
        make_ocr_record(
            1, "20,00", store_id=1, ocr=make_detections(("120", 0.5), ("x", None))
        ),
        make_ocr_record(2, 9, store_id=1, ocr=[]),
        make_ocr_record(3, "FREE", ocr=None),
        make_ocr_record(0, None, split="test", ocr=make_detections(("4", 0.75)))
        | {
            "ground_truth": '{"gt_parse":{"Total":null,"Total":1,"total":{"total_price":[4]}}}'
        },
    ],
    "ocr_files": [
        write(1, 0, 10, body(None, "7500")),
        write(2, 0, 20, body(None, "750")),
        write(3, 1, 10, body("5", "20")),
        write(4, 1, 30, "{"),
        write(5, 7, 40, ""),
        write(5, 7, 40, ""),
        write(6, 7, 35, '{"error": "timeout"}'),
    ],
    "receipt_images": [
        make_image_record(1, None),
        make_image_record(7, b""),
        make_image_record(1, b"", split="test"),
    ],
    "labeled_words": [
        word(5, 3, "9", "TOTAL", conf=0.5),
        word(5, 0, "Cash"),
        word(5, 1, "9", conf=None),
        word(5, 1, "9", conf=None),
        word(5, 2, "sum", None, box=None),
        word(6, 0, "9", conf=0.25),
        word(6, 1, "x", "TOTAL"),
        word(4, 0, "9", conf=0.75, box=[[3, 1], [5, 2], [4, 9], [2, 8]]),
    ],
    "tagger_weights": [
        {"feature": "bias", "weight": -1.0},
        {"feature": "word=9", "weight": 3.0},
    ],
}

RECT = [10.0, 20.0, 110.0, 50.0]
FIRST_RECEIPT = (
    "train",
    5,
    ["Cash", "9", "sum", "9"],
    ["OTHER", "OTHER", None, "TOTAL"],
)

# Each case is (query name, parameters, expected rows).
CASES = [
    (
        "corpus_report",
        {},
        [
            (
                "train",
                2,
                4,
                0.542,
                0.5,
                0.25,
                0.875,
                1,
                25.0,
                2.0,
                2,
                2,
                2510.0,
                9.0,
                7500.0,
            ),
            ("test", 1, 1, 0.75, 0.75, 0.75, 0.75, 0, 0.0, 1.0, 1, 1, 4.0, 4.0, 4.0),
        ],
    ),
    (
        "group_examples",
        {},
        [
            ("train", 4, ["9"], [[2.0, 1.0, 5.0, 9.0]], ["OTHER"]),
            ("train", 5, FIRST_RECEIPT[2], [RECT, RECT, None, RECT], FIRST_RECEIPT[3]),
            ("train", 6, ["9", "x"], [RECT, RECT], ["OTHER", "TOTAL"]),
        ],
    ),
    ("pending_receipts", {}, [("train", 7, 2, at(40)), ("test", 1, 0, None)]),
    (
        "threshold_curve",
        {},
        [(threshold, 2, 3, 0, 0.4, 1.0, 0.571) for threshold in range(-6, -1)]
        + [(threshold, 1, 2, 1, 0.333, 0.5, 0.4) for threshold in range(-1, 2)]
        + [(threshold, 0, 0, 2, 0.0, 0.0, 0.0) for threshold in range(2, 7)],
    ),
    ("false_positive_contexts", {}, [("CASH", 1, 1, 0, 0.5), ("", 1, 1, 0, 0.5)]),
    (
        "reread_gain",
        {},
        [("train", 0, "7500", "lost", 1, 0), ("train", 1, "20", "gained", 0, 0)],
    ),
    (
        "capture_by_total_format",
        {},
        [
            ("AA 9.999", 1, 1, 1, 1),
            ("99,99", 1, 1, 0, 1),
            ("9", 2, 2, 1, 1),
            ("AAAA", 1, 0, 0, 0),
        ],
    ),
    (
        "audit_total_formats",
        {},
        [
            ("train", 0, "Rp 7.500", "7500", True, False, True),
            ("train", 1, "20,00", "20", False, True, False),
            ("train", 3, "FREE", None, False, False, True),
        ],
    ),
    (
        "audit_total_formats",
        {"pattern": "[,]"},
        [("train", 1, "20,00", "20", False, True, False)],
    ),
    ("annotation_key_counts", {}, [("menu", 4), ("total", 5), ("Total", 1)]),
    ("total_value_stats", {}, [(1, 3, 2510.0, 9.0, 7500.0), (None, 1, 4.0, 4.0, 4.0)]),
    (
        "word_label_stats",
        {},
        [
            ("9", 4, 3, 1, 0.5),
            ("Cash", 1, 1, 0, 0.9),
            ("sum", 1, 1, 0, 0.9),
            ("x", 1, 1, 1, 0.9),
        ],
    ),
    ("first_labeled_receipt", {}, [FIRST_RECEIPT]),
    (
        "first_labeled_receipt",
        {"n": 2},
        [FIRST_RECEIPT, ("train", 6, ["9", "x"], ["OTHER", "TOTAL"])],
    ),
    (
        "preview_tokens",
        {},
        [
            ("train", 0, 0, "SUM", 0.88),
            ("train", 0, 1, " ", 0.1),
            ("train", 0, 2, " 7,500", 0.25),
            ("train", 1, 0, "120", 0.5),
            ("train", 1, 1, "x", None),
            ("test", 0, 0, "4", 0.75),
        ],
    ),
    (
        "preview_tokens",
        {"n": 1},
        [
            ("train", 0, 0, "SUM", 0.88),
            ("train", 1, 0, "120", 0.5),
            ("test", 0, 0, "4", 0.75),
        ],
    ),
    ("rescan_queue", {}, [(1, 1, "train", 2, "9", 1.0), (1, 2, "train", 1, "20", 0.0)]),
    ("rescan_queue", {"per_store": 1}, [(1, 1, "train", 2, "9", 1.0)]),
    ("words_per_receipt", {}, [(1.7, 1, 2)]),
    ("label_counts", {}, [("TOTAL", 2), ("OTHER", 4), (None, 1)]),
    (
        "example_summary",
        {},
        [
            ("train", 4, 1, 0, [], ["OTHER"]),
            ("train", 5, 4, 1, [3], ["OTHER", "TOTAL"]),
            ("train", 6, 2, 1, [1], ["OTHER", "TOTAL"]),
        ],
    ),
    (
        "compare_total_rules",
        {},
        [
            ("train", 0, "Rp 7.500", "Rp 7500", "Rp 7500", "7500", False),
            ("train", 1, "20,00", "2000", "2000", "20", False),
            ("train", 2, "9", "9", "9", "9", True),
            ("train", 3, "FREE", "FREE", "FREE", None, False),
            ("test", 0, "4", "4", "4", "4", True),
        ],
    ),
    (
        "capture_by_confidence_cutoff",
        {},
        [(cutoff, 5, 4, 2) for cutoff in (0, 10, 20)]
        + [(cutoff, 4, 4, 1) for cutoff in (30, 40, 50)]
        + [(60, 3, 4, 1), (70, 3, 4, 1), (80, 2, 4, 0), (90, 1, 4, 0)],
    ),
    ("largest_amount_baseline", {}, [("train", 2, 1, 2, 1, 0.333, 0.5, 0.4)]),
]

# One receipt per miss reason, three with a matched total, and annotations with no valid total.
INVALID_ANNOTATIONS = (
    None,
    "{",
    "[]",
    '{"gt_parse": {}}',
    '{"gt_parse": {"total": {}}}',
)
MISS_TABLES = {
    "ocr_records": [
        make_ocr_record(0, "25", " "),
        make_ocr_record(1, "25", "SUM"),
        make_ocr_record(2, "25", "25.00"),
        make_ocr_record(3, "25", "125", "007", "1,25"),
        make_ocr_record(4, "25", "2", " ", " 5"),
        make_ocr_record(5, "25", "26"),
        make_ocr_record(6, "25", "999"),
        make_ocr_record(7, "25", "25"),
        make_ocr_record(8, "25", "SUM", "25"),
        make_ocr_record(9, "25", "SUM", "x", "SUM", "25"),
        make_ocr_record(9, "FREE", split="test"),
        *(
            make_ocr_record(idx, 1, split="test", ground_truth=annotation)
            for idx, annotation in enumerate(INVALID_ANNOTATIONS)
        ),
    ],
    "tagger_weights": [{"feature": "prev=SUM", "weight": 1.0}],
}
MISS_REASONS = (
    "no_text",
    "no_digits",
    "cents",
    "embedded",
    "fragmented",
    "one_digit",
    "absent",
)
ANNOTATION_OUTCOMES = (
    "no_annotation",
    "malformed",
    "no_parse",
    "no_total",
    "no_price",
    "no_digits",
)
NUMBERS_BY_RECEIPT = {
    2: ["2500"],
    3: ["007", "125"],
    4: ["2", "5"],
    5: ["26"],
    6: ["999"],
}
DIGIT_TEXT_BY_RECEIPT = {
    2: "2500",
    3: "125 007 125",
    4: "2 5",
    5: "26",
    6: "999",
    7: "25",
    8: "25",
    9: "25",
}
MISS_CASES = {
    "miss_reasons": [
        ("train", idx, "25", reason) for idx, reason in enumerate(MISS_REASONS)
    ],
    "fragmented_totals": [("train", 4, 0, 2, ["2", "5"], "25")],
    "receipt_numbers": [
        ("train", idx, NUMBERS_BY_RECEIPT.get(idx, ["25"]), digit_text)
        for idx, digit_text in DIGIT_TEXT_BY_RECEIPT.items()
    ],
    "missed_totals": [
        ("train", idx, "exact", "25", NUMBERS_BY_RECEIPT[idx]) for idx in range(2, 7)
    ]
    + [
        ("train", idx, "substring", "25", NUMBERS_BY_RECEIPT[idx])
        for idx in range(4, 7)
    ],
    "annotation_failures": [
        ("train", "parsed", 10),
        *(("test", outcome, 1) for outcome in ANNOTATION_OUTCOMES),
    ],
    "chained_accuracy": [
        ("train", 10, 3, 2, 1, 30.0, 20.0),
        ("test", 0, 0, 0, 0, None, None),
    ],
}

# Each case is (query name, parameters, selected columns, expected rows).
COLUMN_CASES = [
    (
        "attach_totals",
        {},
        ["text", "true_total"],
        [("SUM", "7500"), ("7,500", "7500"), ("120", "20"), ("x", "20"), ("4", "4")],
    ),
    (
        "total_match_exact",
        {},
        ["true_total", "total_exact"],
        [("7500", True), ("20", False), ("9", None), ("4", True)],
    ),
    (
        "total_match_substring",
        {},
        ["true_total", "total_substr"],
        [("7500", True), ("20", True), ("9", None), ("4", True)],
    ),
    *(
        (
            name,
            {"threshold": 0.75},
            ["text", "low_conf"],
            [("SUM", False), ("7,500", True), ("120", True), ("x", None), ("4", False)],
        )
        for name in ("clean_tokens", "flag_low_confidence")
    ),
    (
        "token_flag_counts",
        {"threshold": 0.8},
        ["words", "low_conf_words"],
        [(4, 2), (1, 1)],
    ),
    ("low_confidence_rate", {"threshold": 0.8}, ["low_conf_pct"], [(60.0,)]),
    (
        "receipt_tokens",
        {"ids": [1, 2]},
        ["idx", "pos", "text"],
        [(1, 0, "120"), (1, 1, "x")],
    ),
    (
        "split_train_test",
        {"test_fraction": 0.5, "seed": 1},
        ["fold"],
        [("train",), ("test",)],
    ),
    (
        "encode_subwords",
        {"max_length": 5},
        ["idx", "input_ids", "labels"],
        [
            (5, [0, 3, 3, 3, 2], [-100, 0, -100, -100, -100]),
            (6, [0, 3, 3, 2, 1], [-100, 0, 1, -100, -100]),
        ],
    ),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def values(df):
    return [tuple(row.values()) for row in collect_rows(df)]


@pytest.mark.parametrize(("name", "parameters", "expected"), CASES)
def test_query_returns_expected_rows(spark, worked_dir, name, parameters, expected):
    assert_same_rows(values(QUERIES[name](spark, worked_dir, **parameters)), expected)


@pytest.mark.parametrize(("name", "parameters", "columns", "expected"), COLUMN_CASES)
def test_query_returns_expected_column_values(
    spark, worked_dir, name, parameters, columns, expected
):
    result_df = QUERIES[name](spark, worked_dir, **parameters)
    assert_same_rows(values(result_df.select(columns)), expected)


@pytest.mark.parametrize("name", MISS_CASES)
def test_missed_total_diagnostics_return_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        values(QUERIES[name](spark, write_tables(tmp_path, MISS_TABLES))),
        MISS_CASES[name],
    )


def test_score_tokens_accepts_custom_tagger(spark, worked_dir):
    tagger = build_linear_tagger(
        table(spark, "tagger_weights", [{"feature": "prev=sum", "weight": 2.0}])
    )
    predicted_totals_df = QUERIES["score_tokens"](spark, worked_dir, tagger).where(
        "predicted = 'TOTAL'"
    )
    assert values(predicted_totals_df) == [("train", 5, 3, 2.0, 1, "TOTAL")]

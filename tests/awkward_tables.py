"""A small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and the corrupt images.
"""

import json

import numpy as np

from tests.helpers import (
    FONT,
    annotation,
    at,
    body,
    box,
    detections,
    make_image_record,
    png,
    render_lines,
    make_ocr_record,
    word,
    write,
)

SECONDS_PER_DAY = 86_400
LONG_NUMBER = "123456789012345678901234567890123456789012345"

_OCR_SAMPLES = [
    ("25,000", ["TOTAL", " 25,000 ", "CASH", "25.000"]),
    ("25,000", ["TOTAL", "Rp 25.000"]),
    ("25,000", ["TOTAL", "25,000.00"]),
    ("25,000", ["125,000"]),
    ("25,000", ["TOTAL", "25", "  ", None, "000", "25", "x", "000"]),
    ("25,000", ["25,00O"]),
    ("25,000", ["26,100", "7"]),
    ("25,000", ["TOTAL", "\t", "\N{NO-BREAK SPACE}"]),
    ("25,000", ["  ", ""]),
    ("25,000", []),
    ("111", ["1", "1", "1", "1", "11"]),
    ("7", ["TOTAL", "123"]),
    ("007", ["7", "007", "0", "12\n"]),
    (" 9 500\t", ["Sub total", "9,500", "🙂", '"quoted" \\ \N{LINE SEPARATOR}']),
    ("\N{NO-BREAK SPACE}12,000.50 ", ["12,000"]),
    ("25.000,50", ["25000", "２５０００"]),
    (LONG_NUMBER, ["TOTAL", LONG_NUMBER, "x" * 3000 + "1"]),
    (25000, ["25000"]),
    (25000.5, ["250005"]),
    (["7", "8"], ["7"]),
    ([[1, 2]], ["12"]),
    ("[5]", ["5"]),
    ([], ["1"]),
    ([None, "4"], ["4"]),
    (None, ["1"]),
    (True, ["1"]),
    ("", ["1"]),
    ("FREE", ["FREE"]),
    ("Rp.50", ["50"]),
    ("２５", ["２５"]),
]

_ANNOTATIONS = [
    None,
    "",
    "null",
    "[1]",
    json.dumps(annotation("5")),
    annotation("5")[:-1],
    annotation("5") + " and more",
    annotation("5") + ", {}",
    "{'gt_parse': {'total': {'total_price': '5'}}}",
    '{"gt_parse": []}',
    '{"GT_PARSE": {"total": {"total_price": "5"}}}',
    '{"gt_parse": {}}',
    '{"gt_parse": {"Total": {"total_price": "5"}, "tax": null}}',
    '{"gt_parse": {"total": "5"}}',
    '{"gt_parse": {"total": [{"total_price": "5"}]}}',
    '{"gt_parse": {"total": {}}}',
    json.dumps({"gt_parse": json.dumps({"total": {"total_price": "5"}})}),
    '{"gt_parse": {"total": {"total_price": "4", "total_price": "5"}}}',
    '{"gt_parse": {"total": 1, "total": {"total_price": "5"}}}',
    '{"gt_parse": {"total": {"total_price": "5"}, "total": 1}}',
]

_EDGE_CASE_DETECTIONS = [
    None,
    {"box": None, "text": "TOTAL", "conf": None},
    {"box": [], "text": "48,500", "conf": None},
    {"box": [[1, 2], None, [3], [4, None]], "text": "1", "conf": 0.5},
    {"box": box(-5.5, 0, 630.25, 800), "text": "48500", "conf": 0.285},
    {"box": box(), "text": "9", "conf": 0.0},
    {"box": box(), "text": "9", "conf": 1.0},
    *detections(*"abcdef", conf=0.499),
]

OCR_RECORDS = [
    *(
        make_ocr_record(
            idx,
            total,
            *texts,
            store_id=[7, 7, 7, None][idx % 4],
            scanned_at=at(idx * 9000),
        )
        for idx, (total, texts) in enumerate(_OCR_SAMPLES)
    ),
    *(
        make_ocr_record(
            idx, None, "TOTAL", "5", split="test", ground_truth=text, store_id=idx % 2
        )
        for idx, text in enumerate(_ANNOTATIONS)
    ),
    make_ocr_record(
        100,
        "48,500",
        ocr=_EDGE_CASE_DETECTIONS,
        store_id=8,
        scanned_at=at(SECONDS_PER_DAY / 2 - 0.000001),
    ),
    make_ocr_record(
        101,
        "3",
        ocr=detections("3", "4", conf=0.3),
        store_id=7,
        scanned_at=at(SECONDS_PER_DAY / 2),
    ),
    make_ocr_record(
        102, "3", ocr=detections("55", conf=0.3) + detections("66"), store_id=7
    ),
    make_ocr_record(
        0,
        "1",
        split="validation",
        ocr=None,
        store_id=9,
        scanned_at=at(-400 * SECONDS_PER_DAY),
    ),
    make_ocr_record(
        0, None, split="unlabeled", ocr=[None], ground_truth=None, store_id=10
    ),
]

# Payloads that must not be treated as a completed OCR result.
INVALID_BODIES = [
    None,
    "",
    "   ",
    "null",
    "{}",
    body("5", "5")[:-1],
    body("5", "5") + "}",
    body("5", "5") + body("5", "5"),
    f"[{body('5', '5')}]",
    "{'ocr': []}",
    '{"idx": 1, "error": "out of memory"}',
    '{"ocr": null}',
    '{"ocr": "timed out"}',
    '{"ocr": {"text": "5"}}',
    '{"ocr": [5]}',
    '{"idx": "1", "ocr": []}',
    '{"idx": 1.5, "ocr": []}',
    '{"ground_truth": {"gt_parse": {}}, "ocr": []}',
    '{"ocr": [{"text": 5}]}',
    '{"ocr": [{"te\\u0078t": true}]}',
    '{"ocr": [{"conf": "high"}]}',
    '{"ocr": [{"conf": "NaN"}]}',
    '{"ocr": [{"conf": ""}]}',
    '{"ocr": [{"box": [1, 2]}]}',
    '{"ocr": [{"box": [["1"]]}]}',
]

VALID_BODIES = [
    '{"ocr": []}',
    '{"ocr": [null, {}, {"text": null, "conf": 1, "box": [null, [null]]}], "idx": null}',
    '{\n "ocr": [{"text": "caf\\u00e9 \\"5\\"", "more": {"text": 1}}],\n "seconds": 2\n}\n',
    body("5", "TOTAL", " 5 ", idx=999),
]

OCR_FILES = [
    write(1, 0, 10, body("25,000", "TOTAL", "26,000")),
    write(2, 0, 20, body("31,000", "TOTAL", "31,000", "  ", "CASH")),
    write(2, 0, 20, body("31,000", "TOTAL", "31,000", "  ", "CASH")),
    write(3, 0, 30, body("9", "9")[:40]),
    write(4, 0, -5, body("8", "8")),
    write(5, 1, 3600, body("25,000", "25,000")),
    write(6, 1, 3600, body("25,000")),
    write(7, 2, 3601, json.dumps({"ocr": detections("25.000", " ", conf=0.2)})),
    write(8, 0, 50, "", split="test"),
    write(8, 0, 50, "", split="test"),
    write(9, 0, 40, None, split="test"),
    write(10, 3, 0, body("25,000", "1")),
    write(11, 12, 0, body("007", "007")),
    *(write(100 + i, 4 + i % 3, i, text) for i, text in enumerate(INVALID_BODIES)),
    *(write(200 + i, 200 + i, i, text) for i, text in enumerate(VALID_BODIES)),
]

_CLEAN_PNG = png(
    render_lines("CAFE", "1  TEA   9,500", "TOTAL    9,500", "CASH    10,000")
)
_NOISY_PIXELS = render_lines("SUB TOTAL  12.000", "", "TOTAL  13.  200")
_NOISY_PIXELS[2, 3:9] = 127
_NOISY_PIXELS[3, 3:9] = 128

RECEIPT_IMAGES = [
    make_image_record(0, _CLEAN_PNG, "9,500", seconds=0.5),
    make_image_record(1, _CLEAN_PNG, "9,600"),
    make_image_record(
        2,
        png(np.dstack([_NOISY_PIXELS, _NOISY_PIXELS + 1, _NOISY_PIXELS - 1])),
        "13.200",
    ),
    make_image_record(3, png(render_lines("   ")), "1"),
    make_image_record(4, png(render_lines("THANKS")), "1"),
    make_image_record(5, _CLEAN_PNG[:-20], "9,500"),
    make_image_record(6, b"<p>upload failed</p>"),
    make_image_record(7, b""),
    make_image_record(12345, png(np.zeros((3, 3)))),
    make_image_record(0, png(render_lines("TOTAL  125,000")), "25,000", split="test"),
    make_image_record(0, None, "5", split="validation"),
]

LABELED_WORDS = [
    word(0, 7, "25,000", "TOTAL", box=box(400, 700, 590, 730)),
    word(0, 0, "Sub total", conf=None),
    word(0, 1, "25.000", "TOTAL", conf=1.0),
    word(0, 1, "25.000", "TOTAL", conf=1.0),
    word(0, 5, "TOTAL", None, box=None, conf=0.0),
    word(0, 9, "cash é", "DATE", box=[]),
    word(0, 10, "0030,000", box=box(-5, 0, 630, 800), conf=0.5),
    word(1, 0, "50,000", box=box()[:3]),
    word(1, 1, "TOTAL", box=[[1, 2], [3, 4], [5, None], [7, 8]]),
    word(1, 2, "50000", "TOTAL", box=[[1, 2, 3], [4], [5, 6], [7, 8]]),
    word(1, 3, "Rp " + LONG_NUMBER, "", box=[[1, 2], None, [5, 6], [7, 8]]),
    word(1, 4, "", box=box() + [[0, 0]]),
    word(1, 5, "0"),
    word(2, 0, "1", "total"),
    word(2, 1, "1", "TOTAL "),
    word(3, 3, "🙂\t", None),
    word(4, 0, "TOTAL" + "x" * 508),
    word(4, 1, "25,000", "TOTAL"),
    word(4, 2, "25,000", "TOTAL"),
    *(word(5, pos, "1", "TOTAL" if pos == 509 else "OTHER") for pos in range(510)),
    word(6, 0, "TOTAL 12,000", "TOTAL", box=[[12, 20], [110, 18], [112, 44], [10, 46]]),
    word(0, 0, "1", split="test"),
    word(0, 0, "1", split="test"),
    word(1, 2, "TOTAL", split="test"),
    word(1, 4, "12,000", "TOTAL", split="test"),
    word(0, 0, "12,000", split="validation"),
]

PAGE_SIZES = [
    {"split": split, "idx": idx, "width": width, "height": height}
    for split, idx, width, height in [
        ("train", 0, 600, 800),
        ("train", 0, 600, 800),
        ("train", 1, 600, 800),
        ("train", 2, 0, 800),
        ("train", 3, 600, None),
        ("train", 4, 122, 60),
        ("train", 6, 600, 800),
        ("train", 100, 600, 800),
        ("test", 0, -1, -1),
        ("test", 1, 300, 300),
    ]
]

_SUBWORDS = [
    "T",
    "TO",
    "TOTAL",
    "TOTAL 9",
    "1",
    "2",
    "5",
    "25",
    ",000",
    "0",
    " ",
    "x",
    "é",
    "sh é",
]
_WEIGHTS = {
    "bias": -4.0,
    "x1": 1 / 512,
    "y0": 1 / 1024,
    "price_like": 1.0,
    "digits=5": 3.0,
    "digits=7": 4.0,
    "word=1": -3.0,
    "word=50,000": 1.0,
    "prev=TOTAL": 4.0,
    "prev=": 9.0,
}

TABLES = {
    "ocr_records": OCR_RECORDS,
    "ocr_files": OCR_FILES,
    "receipt_images": RECEIPT_IMAGES,
    "labeled_words": LABELED_WORDS,
    "page_sizes": PAGE_SIZES,
    "glyph_shapes": [
        {"symbol": symbol, "bitmap": bitmap} for symbol, bitmap in FONT.items()
    ],
    "subword_vocab": [
        {"piece_id": 4 + i, "piece": piece} for i, piece in enumerate(_SUBWORDS)
    ],
    "tagger_weights": [
        {"feature": name, "weight": weight} for name, weight in _WEIGHTS.items()
    ],
}

"""Brute-force reference implementations of computations that can't be expressed in SQL."""

import functools
import itertools
import struct
import zlib
from collections import defaultdict

import numpy as np

from receiptlens.queries.shared_sql import build_totals_cte
from tests.helpers import read_rows, run_sql


def digits(text):
    return "".join(character for character in text if character in "0123456789")


def decode_unfiltered_png(content):
    """Decode an unfiltered 8-bit PNG (the format of all test images) to RGB; return None if corrupt."""
    if not content or content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        return None
    width, height = struct.unpack(">II", content[16:24])
    data, offset = b"", 8
    while offset < len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        data += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    scanlines = np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, -1)
    assert not scanlines[:, 0].any()
    return np.broadcast_to(
        scanlines[:, 1:].reshape(height, width, -1), (height, width, 3)
    )


def recognize_page(pixels, font):
    """Match each cell to its nearest glyph, then group each row's glyphs into detections."""

    @functools.cache
    def find_nearest_glyph(cell):
        return min(
            (sum(map(str.__ne__, cell, bitmap)), symbol)
            for symbol, bitmap in font.items()
        )

    binarized = np.where(pixels.mean(axis=2) < 128, "1", "0")
    detections = []
    for top in range(0, len(binarized) - 7, 8):
        x_offsets = range(0, binarized.shape[1] - 5, 6)
        cells = [
            find_nearest_glyph("".join(binarized[top : top + 8, left : left + 6].flat))
            for left in x_offsets
        ]
        spans = []
        for column, (_, symbol) in enumerate(cells):
            if symbol != " " and spans and column - spans[-1][1] <= 1:
                spans[-1][1] = column + 1
            elif symbol != " ":
                spans.append([column, column + 1])
        for start, end in spans:
            errors, symbols = zip(*cells[start:end])
            corners = [[start, top], [end, top], [end, top + 8], [start, top + 8]]
            detections.append(
                {
                    "text": "".join(symbols),
                    "conf": len(symbols) / (len(symbols) + sum(errors)),
                    "box": [[6.0 * x, float(y)] for x, y in corners],
                }
            )
    return detections


@functools.cache
def pictures_of(data_dir):
    """Return image rows keyed by receipt, with ``pixels``, ``ocr`` and ``true_total`` added."""
    font = {row["symbol"]: row["bitmap"] for row in read_rows(data_dir, "glyph_shapes")}
    columns = "split, idx, content, ground_truth, true_total"
    rows = run_sql(
        f"WITH {build_totals_cte('receipt_images')} SELECT {columns} FROM totals",
        data_dir,
    )
    images = {}
    for row in rows.to_pylist():
        pixels = decode_unfiltered_png(row["content"])
        ocr = None if pixels is None else recognize_page(pixels, font)
        images[row["split"], row["idx"]] = {**row, "pixels": pixels, "ocr": ocr}
    return images


def extract_numbers(image):
    return [
        number
        for detection in image["ocr"] or []
        if (number := digits(detection["text"]))
    ]


def group_words_by_receipt(rows):
    """Return each receipt's words in reading order, deduplicated by position."""
    receipts = defaultdict(dict)
    for row in rows:
        receipts[row["split"], row["idx"]][row["pos"]] = row
    return {
        key: [words[pos] for pos in sorted(words)] for key, words in receipts.items()
    }


def trainable_receipts(data_dir):
    receipts = group_words_by_receipt(read_rows(data_dir, "labeled_words"))
    return {
        key: words
        for key, words in receipts.items()
        if any(word["label"] == "TOTAL" for word in words)
    }


def tokenize_subwords(text, vocab):
    token_ids = []
    while text:
        piece = max(
            (piece for piece in vocab if text.startswith(piece)), key=len, default=None
        )
        token_ids.append(vocab.get(piece, 3))
        text = text[len(piece or "?") :]
    return token_ids


def find_fragment_spans(numbers, total):
    return [
        (start, end - start)
        for start, end in itertools.combinations(range(len(numbers) + 1), 2)
        if end - start >= 2
        and all(numbers[start:end])
        and "".join(numbers[start:end]) == total
    ]

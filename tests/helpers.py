"""Test data builders and assertion helpers."""

import json
import struct
import zlib
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from receiptlens.schemas import TABLE_SCHEMAS
from receiptlens.scratch import create_small_dataframe
from receiptlens.session import session_settings

START_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)


def _build_font():
    """Build random glyph bitmaps that differ in about half their pixels, plus a blank space glyph."""
    rng = np.random.default_rng(0)
    symbols = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ.,"
    bitmaps = {symbol: "".join(map(str, rng.integers(0, 2, 48))) for symbol in symbols}
    return {" ": "0" * 48, **bitmaps}


FONT = _build_font()


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def annotation(total):
    return json.dumps({"gt_parse": {"menu": [], "total": {"total_price": total}}})


def box(x0=10, y0=20, x1=110, y1=50):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1]]


def detections(*texts, conf=0.9):
    return [
        {"box": box(y0=40 * row, y1=40 * row + 30), "text": text, "conf": conf}
        for row, text in enumerate(texts)
    ]


def make_ocr_record(idx, total, *texts, split="train", **overrides):
    ocr = detections(*texts)
    return {
        "split": split,
        "idx": idx,
        "ground_truth": annotation(total),
        "ocr": ocr,
        **overrides,
    }


def body(total, *texts, idx=None):
    return json.dumps(
        {"idx": idx, "ground_truth": annotation(total), "ocr": detections(*texts)}
    )


def write(write_id, idx, seconds, payload, split="train"):
    return {
        "write_id": write_id,
        "split": split,
        "idx": idx,
        "written_at": at(seconds),
        "body": payload,
    }


def word(idx, pos, text, label="OTHER", split="train", **overrides):
    fields = {"text": text, "conf": 0.9, "box": box(), "label": label}
    return {"split": split, "idx": idx, "pos": pos, **fields, **overrides}


def make_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def make_png_file(
    width, height, bit_depth, color_type, scanlines, interlace=0, extra_chunks=b""
):
    """Build a PNG from already filtered ``scanlines``, splitting the data across two IDAT chunks."""
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, color_type, 0, 0, interlace
    )
    data = zlib.compress(scanlines)
    chunks = [make_png_chunk(b"IHDR", header), extra_chunks]
    chunks += [
        make_png_chunk(b"IDAT", data[:5]),
        make_png_chunk(b"IDAT", data[5:]),
        make_png_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def png(pixels):
    """Encode an 8-bit grayscale or RGB array as an unfiltered PNG."""
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels.astype(np.uint8))
    return make_png_file(
        pixels.shape[1], pixels.shape[0], 8, 0 if pixels.ndim == 2 else 2, scanlines
    )


def jpeg(spark, pixels):
    """Encode a grayscale or RGB array as a JPEG using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java.io.ByteArrayInputStream(png(pixels))), "jpeg", output_stream
    )
    return bytes(output_stream.toByteArray())


def render_lines(*lines):
    """Render lines of text in ``FONT``, with a margin smaller than one cell."""
    page = np.full((8 * len(lines) + 3, 6 * max(map(len, lines)) + 2), 230, np.uint8)
    for row, line in enumerate(lines):
        for column, symbol in enumerate(line):
            glyph_mask = np.array(list(FONT[symbol])).reshape(8, 6) == "1"
            page[8 * row : 8 * row + 8, 6 * column : 6 * column + 6][glyph_mask] = 30
    return page


def make_image_record(idx, content, total=None, seconds=0, split="train"):
    return {
        "split": split,
        "idx": idx,
        "content": content,
        "ground_truth": None if total is None else annotation(total),
        "uploaded_at": at(seconds),
    }


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, rows):
    """Create a DataFrame from ``rows`` with the named table's schema; missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Those missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def evaluate(spark, column_fn, data_type, values):
    """Apply a Column function to ``values`` of type ``data_type`` and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    results = df.select("place", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df):
    """Count the files read by scans that include a ``content`` or ``image`` column."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    content_scans = (
        scan for scan in scans if {"content", "image"} & set(scan.schema().fieldNames())
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in content_scans)


def index_by_receipt(rows):
    rows_by_receipt = {(row["split"], row["idx"]): row for row in rows}
    assert len(rows_by_receipt) == len(rows), "a receipt occurs twice"
    return rows_by_receipt


def _normalize_value(value, number=float):
    """Recursively convert containers to tuples and datetimes to UTC, applying ``number`` to each float."""
    if isinstance(value, dict):
        value = list(value.items())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item, number) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return number(value) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, tolerating floating-point rounding such as in sums."""
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = sorted((actual - expected).elements(), key=repr)
    missing = sorted((expected - actual).elements(), key=repr)
    assert unexpected == [
        _normalize_value(row, partial(pytest.approx, rel=1e-12)) for row in missing
    ]


def read_visible_files(directory):
    """Return the contents of every non-hidden file under ``directory``, keyed by path."""
    paths = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {path: path.read_bytes() for path in paths}


def simulate_crash_before_commit(checkpoint_dir):
    """Delete the latest commit log entries to simulate a crash between writing and committing a batch."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

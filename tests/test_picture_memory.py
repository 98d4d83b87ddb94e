"""Test that an OCR task buffers results for only a few images, regardless of input batch size."""

import sys

import pyarrow as pa
import pytest

from receiptlens.operators.pictures import ocr_images
from tests.helpers import make_image_record, png, render_lines, table

PICTURES, WORDS = 2000, 10

# Each detection allocates about 20 objects, so this limit fits the results of about 250 images.
MAX_OBJECTS = 50_000


@pytest.fixture
def pictures(spark):
    """Return images in a single partition, so one task receives them in one batch."""
    png_bytes = png(render_lines("A"))
    rows = [make_image_record(idx, png_bytes) for idx in range(PICTURES)]
    return table(spark, "receipt_images", rows).coalesce(1)


@pytest.fixture
def engine():
    """Return a fake OCR engine whose text reports net allocations since the task's first image."""

    def load_engine():
        # PyArrow imports pandas on its first conversion. Warm it up to exclude those allocations.
        pa.array([0])
        block_counts = []

        def recognize(pixels, scale):
            block_counts.append(sys.getallocatedblocks())
            return [
                (
                    [[0, 0], [6, 0], [6, 8], [0, 8]],
                    str(block_counts[-1] - block_counts[0]),
                    1,
                )
            ] * WORDS

        return recognize

    return load_engine


def test_ocr_memory_usage_is_bounded(pictures, engine):
    allocation_deltas = [
        int(row.ocr[0].text) for row in ocr_images(pictures, engine).collect()
    ]
    assert len(allocation_deltas) == PICTURES and max(allocation_deltas) < MAX_OBJECTS

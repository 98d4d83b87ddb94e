"""Image decoding and OCR on the executors. Image bytes are never shuffled here.

An *engine* is a zero-argument factory that returns a *recogniser*. It is called once per task, so
it can load a model. A recogniser takes RGB pixels and the factor they were upscaled by, and returns
``(box, text, conf)`` for each detection, in reading order. Pass an :class:`OcrSetup` in place of an
engine to also configure the image decoder and accelerators.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.resource import ResourceProfile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from receiptlens.functions.detections import digit_strings, any_contains_total
from receiptlens.functions.text import ocr_digits
from receiptlens.imaging.glyphs import Detection, GlyphReader
from receiptlens.imaging.png import SIGNATURE, decode_png
from receiptlens.imaging.resample import enlarge, thumbnail
from receiptlens.joins import join_receipt_columns
from receiptlens.operators.misses import filter_substring_misses
from receiptlens.operators.tokens import explode_tokens
from receiptlens.schemas import DETECTIONS_TYPE, RECEIPT_KEY_COLUMNS, build_schema

Recogniser = Callable[[np.ndarray, float], Iterable[Detection]]
OcrEngine = Callable[[], Recogniser]
Decoder = Callable[[bytes], np.ndarray]

# ``error_kind`` values for an invalid image file and for a failure that may succeed on retry.
UNREADABLE = "unreadable"
UNRECOGNISED = "unrecognised"

# The font is serialized with every task, so cap its size.
MAX_FONT_SYMBOLS = 10_000

# Results are much larger as Python objects than their source files, so keep batches small.
IMAGE_BATCH_SIZE = 64

_CHANNEL_SUMS_SCHEMA = build_schema(
    red_sum=LongType(), green_sum=LongType(), blue_sum=LongType()
)


@dataclass(frozen=True)
class OcrSetup:
    """An OCR ``engine`` with its image decoder and resource profile.

    ``decoder`` converts file bytes to ``(height, width, 3)`` pixels, and raises ``ValueError`` or
    ``OSError`` for an invalid file. ``profile`` requests accelerators for the OCR stage only.
    """

    engine: OcrEngine
    decoder: Decoder = decode_png
    profile: ResourceProfile | None = None

    @classmethod
    def of(cls, engine: OcrEngine) -> "OcrSetup":
        """Wrap ``engine`` with the default settings, unless it is already an ``OcrSetup``."""
        return engine if isinstance(engine, cls) else cls(engine)

    def __call__(self) -> Recogniser:
        return self.engine()


def build_glyph_engine(glyph_shapes: DataFrame) -> OcrEngine:
    """Create the built-in OCR engine for receipts printed in the font of ``glyph_shapes``."""
    font = glyph_shapes.select("symbol", "bitmap").take(MAX_FONT_SYMBOLS + 1)
    if not 0 < len(font) <= MAX_FONT_SYMBOLS:
        raise ValueError(f"a font needs between 1 and {MAX_FONT_SYMBOLS} symbols")
    return partial(GlyphReader, dict(font))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most ``max_rows`` rows, preserving row order."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _map_images(
    images: DataFrame,
    make_processor: Callable[[], Callable[[np.ndarray], dict[str, Any]]],
    fields: StructType,
    keep: Sequence[str] = (),
    scale: float = 1,
    decoder: Decoder = decode_png,
    profile: ResourceProfile | None = None,
    record_failures: bool = False,
) -> DataFrame:
    """Return one row per image with its size and the ``fields`` computed from its pixels.

    An invalid file gets only an ``error`` and ``error_kind``. Any other exception fails the task,
    unless ``record_failures`` is set, in which case it is recorded in the same columns.
    """
    if scale < 1:
        raise ValueError(f"scale must be at least 1, not {scale}")
    passthrough = [*RECEIPT_KEY_COLUMNS, *keep]
    image_schema = build_schema(fields, width=IntegerType(), height=IntegerType())
    result_schema = build_schema(
        image_schema, error=StringType(), error_kind=StringType()
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = make_processor()

        def process_image(content: bytes) -> dict[str, Any]:
            try:
                pixels = decoder(content)
            except (ValueError, OSError) as error:
                return _build_error_fields(UNREADABLE, error)
            pixels = enlarge(pixels, scale)
            return {
                "height": pixels.shape[0],
                "width": pixels.shape[1],
                **processor(pixels),
            }

        def try_process_image(content: pa.Scalar) -> dict[str, Any]:
            try:
                return process_image(content.as_py() or b"")
            except Exception as error:
                if not record_failures:
                    raise
                return _build_error_fields(UNRECOGNISED, error)

        for batch in slice_batches(batches, IMAGE_BATCH_SIZE):
            results = pa.RecordBatch.from_pylist(
                list(map(try_process_image, batch["content"])), arrow_schema
            )
            yield pa.record_batch(
                batch.select(passthrough).columns + results.columns,
                passthrough + result_schema.names,
            )

    inputs = images.select(*dict.fromkeys([*passthrough, "content"]))
    output_schema = build_schema(
        StructType([inputs.schema[name] for name in passthrough]), result_schema
    )
    return inputs.mapInArrow(process_batches, output_schema, profile=profile)


def _build_error_fields(kind: str, error: Exception) -> dict[str, str]:
    return {"error": f"{type(error).__name__}: {error}", "error_kind": kind}


def _sum_channels(pixels: np.ndarray) -> dict[str, int]:
    sums = (int(pixels[:, :, channel].sum(dtype=np.int64)) for channel in range(3))
    return dict(zip(_CHANNEL_SUMS_SCHEMA.names, sums))


def decode_images(
    images: DataFrame,
    with_pixels: bool = False,
    decoder: Decoder = decode_png,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each image and return its ``readable`` flag, size, channel sums and any ``error``.

    ``with_pixels`` adds the row-major RGB bytes as ``pixels``. ``keep`` lists input columns to
    pass through.
    """

    def extract_fields(pixels: np.ndarray) -> dict[str, Any]:
        channel_sums = _sum_channels(pixels)
        return (
            {**channel_sums, "pixels": pixels.tobytes()}
            if with_pixels
            else channel_sums
        )

    fields = (
        build_schema(_CHANNEL_SUMS_SCHEMA, pixels=BinaryType())
        if with_pixels
        else _CHANNEL_SUMS_SCHEMA
    )
    readable = col("error").isNull().alias("readable")
    decoded = _map_images(images, lambda: extract_fields, fields, keep, decoder=decoder)
    return decoded.select(
        *RECEIPT_KEY_COLUMNS, *keep, readable, "width", "height", *fields.names, "error"
    )


def read_image_sizes(images: DataFrame) -> DataFrame:
    """Read ``width`` and ``height`` from each PNG header without decoding the image."""

    def read_header_int(offset: int) -> Column:
        return conv(F.hex(substring("content", offset + 1, 4)), 16, 10).try_cast("int")

    return images.where(
        substring("content", 1, len(SIGNATURE)) == lit(SIGNATURE)
    ).select(
        *RECEIPT_KEY_COLUMNS,
        read_header_int(16).alias("width"),
        read_header_int(20).alias("height"),
    )


def ocr_images(
    images: DataFrame,
    engine: OcrEngine,
    keep: Sequence[str] = ("ground_truth",),
    scale: float = 1,
    thumbnail_size: int | None = None,
    record_failures: bool = False,
    with_channel_sums: bool = False,
) -> DataFrame:
    """Run OCR and return one row per image with its ``ocr`` detections and size, or an ``error``.

    By default only invalid files produce error rows. A recogniser exception fails the task, which
    Spark retries; with ``record_failures`` the image gets ``error_kind`` UNRECOGNISED instead.

    ``keep`` lists input columns to pass through, and ``scale`` upscales the images before OCR.
    ``thumbnail_size`` adds ``page``, a square RGB thumbnail that many pixels wide.
    ``with_channel_sums`` adds the sums from :func:`decode_images`. Supports streaming input.

    Every action on the result reruns OCR, so persist it before reuse.
    """
    setup = OcrSetup.of(engine)
    load_recogniser = setup.engine

    def make_ocr_processor() -> Callable[[np.ndarray], dict[str, Any]]:
        recognise = load_recogniser()
        return lambda pixels: {
            "ocr": [
                _to_builtin_types(*detection) for detection in recognise(pixels, scale)
            ],
            "page": (
                thumbnail(pixels, thumbnail_size).tobytes() if thumbnail_size else None
            ),
            **(_sum_channels(pixels) if with_channel_sums else {}),
        }

    fields = build_schema(
        ocr=DETECTIONS_TYPE, **({"page": BinaryType()} if thumbnail_size else {})
    )
    if with_channel_sums:
        fields = build_schema(fields, _CHANNEL_SUMS_SCHEMA)
    return _map_images(
        images,
        make_ocr_processor,
        fields,
        keep,
        scale,
        setup.decoder,
        setup.profile,
        record_failures,
    )


def _to_builtin_types(
    box: Iterable[Iterable[float]], text: str, conf: float | None
) -> tuple:
    """Convert a detection to built-in Python types, whatever numeric types the recogniser uses."""
    return (
        [[float(x), float(y)] for x, y in box],
        text,
        None if conf is None else float(conf),
    )


def find_missed_images(images: DataFrame, engine: OcrEngine) -> DataFrame:
    """Return images where the first OCR pass finds numbers, but none containing the total.

    The image bytes are passed through the OCR stage to avoid joining them back in.
    """
    ocr_results = ocr_images(images, engine, keep=("ground_truth", "content"))
    return filter_substring_misses(ocr_results).select(
        *RECEIPT_KEY_COLUMNS,
        "content",
        "true_total",
        digit_strings(col("texts")).alias("first_digits"),
    )


def reread_missed_totals(
    images: DataFrame, engine: OcrEngine, scale: float = 2
) -> DataFrame:
    """Upscale only the images with a missed total, rerun OCR and flag the totals ``recovered``."""
    texts = col("ocr.text")
    retry_results = ocr_images(
        find_missed_images(images, engine),
        engine,
        keep=("true_total", "first_digits"),
        scale=scale,
    )
    return retry_results.select(
        *RECEIPT_KEY_COLUMNS,
        "true_total",
        "first_digits",
        "width",
        "height",
        digit_strings(texts).alias("second_digits"),
        any_contains_total(texts, col("true_total")).alias("recovered"),
    )


def reocr_upscaled(
    images: DataFrame, engine: OcrEngine, scales: Sequence[float] = (1, 2)
) -> DataFrame:
    """Run OCR at each scale and return every number found, with its confidence to 2 decimals."""

    def ocr_at_scale(scale: float) -> DataFrame:
        ocr_results = ocr_images(images, engine, keep=(), scale=scale)
        return explode_tokens(ocr_results, ("text", "conf")).select(
            *RECEIPT_KEY_COLUMNS,
            lit(float(scale)).alias("scale"),
            "pos",
            ocr_digits(col("text")).alias("digits"),
            F.round("conf", 2).alias("conf"),
        )

    return reduce(DataFrame.unionByName, map(ocr_at_scale, scales)).where(
        col("digits") != ""
    )


def attach_annotations(df: DataFrame, annotations: DataFrame) -> DataFrame:
    """Join each receipt's ``ground_truth`` onto ``df``. Drop unneeded image bytes before joining."""
    return join_receipt_columns(df, annotations, "ground_truth")

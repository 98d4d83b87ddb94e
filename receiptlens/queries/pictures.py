"""Queries that ingest, decode and run OCR on receipt images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from receiptlens.operators import pictures, tokens
from receiptlens.plans import ingest, ocr
from receiptlens.queries.storage import import_ocr_files
from receiptlens.schemas import RECEIPT_KEY_COLUMNS
from receiptlens.scratch import checkpoint_dataframe, new_scratch_path
from receiptlens.sources import images
from receiptlens.sources.ocr_json import OcrFolder
from receiptlens.sources.tables import load_table, table_path


def load_default_engine(spark: SparkSession, data_dir: str) -> pictures.OcrEngine:
    """Create the built-in OCR engine from the font glyphs in the data folder."""
    return pictures.build_glyph_engine(load_table(spark, data_dir, "glyph_shapes"))


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.repartition_to_cores(load_table(spark, data_dir, "receipt_images"))


def load_images_and_engine(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, pictures.OcrEngine]:
    """Load the receipt images and the default OCR engine from the data folder."""
    return _load_images(spark, data_dir), load_default_engine(spark, data_dir)


def ingest_receipt_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the images as Parquet shards per split and report each split's size."""
    source_path = table_path(data_dir, "receipt_images")
    return ingest.ingest_dataset(spark, source_path, new_scratch_path(spark, "shards"))


INGEST_RECEIPT_DATASET_SQL = """
SELECT split, count(*) AS receipts, count(*) FILTER (octet_length(content) > 0) AS with_image,
  count(ground_truth) AS with_annotation,
  coalesce(sum(octet_length(content)), 0)::BIGINT AS image_bytes,
  min(idx) AS first_idx, max(idx) AS last_idx
FROM receipt_images GROUP BY split
"""


def scan_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the images by split, load each split from its own path and list its receipts."""
    folder = new_scratch_path(spark, "shards")
    images.write_image_shards(load_table(spark, data_dir, "receipt_images"), folder)
    n_bytes = length("content").cast("bigint").alias("n_bytes")
    return images.scan_image_shards(spark, folder).select(
        *RECEIPT_KEY_COLUMNS, n_bytes, "ground_truth"
    )


SCAN_DATASET_SPLITS_SQL = """
SELECT split, idx, octet_length(content) AS n_bytes, ground_truth FROM receipt_images
"""


def scan_receipt_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images as files, load them by path and join each receipt's annotation."""
    receipt_images = load_table(spark, data_dir, "receipt_images")
    folder = new_scratch_path(spark, "pictures")
    images.write_image_files(receipt_images, folder)
    digests = images.scan_receipt_images(spark, folder).select(
        *RECEIPT_KEY_COLUMNS,
        length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )
    return pictures.attach_annotations(digests, receipt_images)


SCAN_RECEIPT_IMAGES_SQL = """
SELECT split, idx, octet_length(content) AS n_bytes, sha256(content) AS content_sha256, ground_truth
FROM receipt_images WHERE octet_length(content) > 0
"""


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image to RGB, return its size and channel sums, and flag decoding failures."""
    return pictures.decode_images(_load_images(spark, data_dir)).drop("error")


def ocr_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR without writing output and return each image's size and texts, or its error."""
    receipt_images, engine = load_images_and_engine(spark, data_dir)
    ocr_results = pictures.ocr_images(receipt_images, engine, keep=())
    return ocr_results.select(
        *RECEIPT_KEY_COLUMNS, "width", "height", col("ocr.text").alias("texts"), "error"
    )


def ocr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on every image, write the records as JSON and return their detections."""
    folder = new_scratch_path(spark, "ocr")
    receipt_images, engine = load_images_and_engine(spark, data_dir)
    ocr.run_ocr(receipt_images, folder, engine)
    return tokens.explode_tokens(ocr.stored_records(OcrFolder(spark, folder)))


def ocr_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run from its raw OCR files, then rerun to show no work remains."""
    receipt_images, engine = load_images_and_engine(spark, data_dir)
    folder = import_ocr_files(spark, data_dir)
    first_run = ocr.resume_ocr(receipt_images, folder, engine)
    second_run = ocr.resume_ocr(receipt_images, folder, engine)
    return first_run.join(
        second_run.select("split", col("done").alias("done_again")), "split"
    )


def reocr_missed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun OCR at 2x scale on images with a missed total to test if resolution is the cause."""
    receipt_images, engine = load_images_and_engine(spark, data_dir)
    return pictures.reread_missed_totals(receipt_images, engine).withColumnsRenamed(
        {
            "first_digits": "digits_1x",
            "width": "width_2x",
            "height": "height_2x",
            "second_digits": "digits_2x",
        }
    )


def reocr_upscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OCR number and its confidence at 1x and 2x for images with a missed total."""
    receipt_images, engine = load_images_and_engine(spark, data_dir)
    return pictures.reocr_upscaled(
        checkpoint_dataframe(pictures.find_missed_images(receipt_images, engine)),
        engine,
    )

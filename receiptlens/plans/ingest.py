"""Ingest a dataset of scanned receipts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, zeroifnull

from receiptlens.schemas import RECEIPT_IMAGES_SCHEMA
from receiptlens.sources.images import (
    scan_validated_parquet,
    scan_image_shards,
    write_image_shards,
)


def summarize_splits(images: DataFrame) -> DataFrame:
    """Return the receipt, image, annotation and byte counts and the ``idx`` range of each split."""
    n_bytes = zeroifnull(length("content"))
    return images.groupBy("split").agg(
        count("*").alias("receipts"),
        count_if(n_bytes > 0).alias("with_image"),
        count("ground_truth").alias("with_annotation"),
        F.sum(n_bytes).alias("image_bytes"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
    )


def ingest_dataset(
    spark: SparkSession, source: str, target: str, splits: Sequence[str] | None = None
) -> DataFrame:
    """Write the receipts at ``source`` as shards per split and return a summary of the output.

    A rerun overwrites the shards. Fails if a requested split has no shards or a field is missing.
    """
    images = scan_validated_parquet(spark, source, RECEIPT_IMAGES_SCHEMA)
    if splits is not None:
        images = images.where(col("split").isin(list(splits)))
    write_image_shards(images, target)
    return summarize_splits(scan_image_shards(spark, target, splits))

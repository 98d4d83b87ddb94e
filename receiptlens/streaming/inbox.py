"""Streaming file sources. An inbox is a landing folder for incoming Parquet or image files."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from receiptlens.schemas import RECEIPT_KEY_COLUMNS
from receiptlens.scratch import new_scratch_path
from receiptlens.sources import files
from receiptlens.sources.images import scan_image_files

# By default Spark ignores files more than a week older than the latest one. Late-arriving files
# keep their original modification times and must not be skipped.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox`` recursively. ``max_batch_bytes`` limits batch size."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(inbox)


def read_image_inbox(
    spark: SparkSession,
    inbox: str,
    pattern: str = "*.png",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``SPLIT/IDX.SUFFIX`` files in ``inbox`` as unannotated images."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    null_ground_truth = lit(None).cast("string").alias("ground_truth")
    return scan_image_files(reader, inbox, pattern).select(
        *RECEIPT_KEY_COLUMNS, "content", null_ground_truth
    )


def read_ocr_lines(spark: SparkSession, ocr_folder: str) -> DataFrame:
    """Stream the lines committed by an OCR stream. A receipt's lines arrive in the same batch."""
    reader = spark.readStream.schema("value string, kind string, split string")
    return reader.option("maxFileAge", _MAX_FILE_AGE).text(ocr_folder)


def read_table_as_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet table stored as a single file or as a folder, partitioned or not."""
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, sep, name = path.rpartition("/")
        path = (
            folder
            + sep
            + "".join(ch if ch.isalnum() else f"\\{ch}" for ch in name)
            + "{}"
        )
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    df: DataFrame, inbox: str, key: Sequence[str], num_batches: int
) -> Iterator[int]:
    """Backfill a stream by replaying ``df`` into a new inbox in batches, yielding after each.

    Every row is delivered exactly once and unchanged. Rows are hash-partitioned by ``key``, so they
    don't arrive in event-time order. The inbox must be on the same file system as the shared
    scratch folder.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "outbox")
    batched_df = df.withColumn("delivery", pmod(xxhash64(*key), num_batches))
    batched_df.write.partitionBy("delivery").parquet(staging_path)
    files.make_folder(spark, inbox)
    for batch_id in range(num_batches):
        if files.exists(spark, f"{staging_path}/delivery={batch_id}"):
            files.move(
                spark,
                f"{staging_path}/delivery={batch_id}",
                f"{inbox}/delivery-{batch_id}",
            )
        yield batch_id

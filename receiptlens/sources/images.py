"""Readers and writers for receipt images, stored as Parquet shards or as individual files."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from receiptlens.schemas import (
    RECEIPT_JOIN_KEYS,
    RECEIPT_KEY_COLUMNS,
    RECEIPT_IMAGES_SCHEMA,
)
from receiptlens.sources import files
from receiptlens.sources.commits import get_current_splits, replacing_splits
from receiptlens.sources.file_sets import file_column

# An image file is named after its receipt's idx, zero-padded to this many digits.
FILE_NAME_DIGITS = 4

# Session settings for reading many small image files. Spark's default file open cost of 4 MB limits
# a task to 32 images, so task startup dominates the run time. Spark also looks up each file's block
# locations, but data locality doesn't help a task that reads thousands of files.
SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def scan_validated_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema, raising if a column not in ``optional`` is missing.

    Spark would otherwise fill missing columns with nulls, so a dataset without ``content`` would
    look like a dataset of unreadable images.
    """
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        raise FileNotFoundError(f"there are no Parquet files at {path}") from error
    if missing := [
        name for name in schema.names if name not in (*actual_columns, *optional)
    ]:
        raise ValueError(f"{path} lacks the fields {missing}; it has {actual_columns}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan_dataset_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    schema: StructType = RECEIPT_IMAGES_SCHEMA,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Load each named split from its own Parquet path or glob, adding ``split`` and ``file``."""
    shard_schema = StructType([field for field in schema if field.name != "split"])
    dfs = [
        scan_validated_parquet(spark, path, shard_schema, optional).select(
            lit(split).alias("split"), "*", file_column()
        )
        for split, path in paths.items()
    ]
    return (
        reduce(DataFrame.unionByName, dfs) if dfs else spark.createDataFrame([], schema)
    )


def repartition_to_cores(images: DataFrame) -> DataFrame:
    """Repartition images to one partition per core if they would use at most half the cores.

    Spark sizes partitions by bytes, but images cost far more to process per byte than ordinary
    rows. A scan with enough partitions is returned unchanged to avoid shuffling large tables.
    """
    num_cores = images.sparkSession.sparkContext.defaultParallelism
    if 2 * images.rdd.getNumPartitions() > num_cores:
        return images
    return images.repartition(num_cores, *RECEIPT_JOIN_KEYS)


def write_image_shards(images: DataFrame, folder: str) -> None:
    """Write images as Parquet shards partitioned by split, atomically replacing those splits."""
    with replacing_splits(images.sparkSession, folder) as version_path:
        images.write.partitionBy("split").parquet(version_path)


def scan_image_shards(
    spark: SparkSession, folder: str, splits: Sequence[str] | None = None
) -> DataFrame:
    """Load the given splits (default: all) from a folder written by :func:`write_image_shards`."""
    paths = get_current_splits(spark, folder, splits)
    if missing := [split for split in splits or () if split not in paths]:
        raise FileNotFoundError(f"{folder} has no shards for the splits {missing}")
    return scan_dataset_splits(spark, paths)


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """Load images from a shard folder or a plain Parquet table. Annotations are optional."""
    optional = ("ground_truth", "uploaded_at")
    if split_paths := get_current_splits(spark, path):
        return scan_dataset_splits(spark, split_paths, optional=optional)
    return scan_validated_parquet(spark, path, RECEIPT_IMAGES_SCHEMA, optional)


def write_image_files(
    images: DataFrame, folder: str, suffix: str | Column = "png"
) -> None:
    """Write each non-empty image to its own file, ``SPLIT/IDX.SUFFIX``.

    Executors write the files through PyArrow. Each file is renamed into place once complete, and
    task retries are idempotent because they rewrite the same files.
    """
    spark = images.sparkSession
    files.make_folder(spark, folder)
    uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.writing-{uuid.uuid4().hex}"
        for batch in batches:
            for split in batch["split"].unique().to_pylist():
                fs.create_dir(f"{root}/{split}")
            for image in batch.to_pylist():
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(image["content"])
                fs.move(temp_path, f"{root}/{image['split']}/{image['name']}")
            yield batch.select(["name"])

    # Escape split names to prevent path traversal and keep them visible to Spark's file listing.
    encoded_split = url_encode("split")
    for pattern, replacement in ((r"\+", "%20"), (r"^\.", "%2E"), ("^_", "%5F")):
        encoded_split = regexp_replace(encoded_split, pattern, replacement)
    file_name = format_string(f"%0{FILE_NAME_DIGITS}d.%s", "idx", lit(suffix))
    files_df = images.where(length("content") > 0).select(
        encoded_split.alias("split"), file_name.alias("name"), "content"
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def scan_receipt_images(
    spark: SparkSession, folder: str, pattern: str = "*.png"
) -> DataFrame:
    """Read the ``content`` of each ``SPLIT/IDX.SUFFIX`` file matching the glob ``pattern``.

    The receipt key is parsed from the path. Use a pattern like ``*.{png,jpg}`` for other formats.
    """
    images = scan_image_files(spark.read.format("binaryFile"), folder, pattern)
    return images.select(*RECEIPT_KEY_COLUMNS, "content")


def scan_image_files(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Load ``SPLIT/IDX.SUFFIX`` files with ``reader``, adding the receipt key and ``file``."""
    images = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    path = col("_metadata.file_path")
    key_regex = r"/([^/]+)/(-?[0-9]+)\.[^/.]+$"
    # Decode twice: the split name is percent-encoded on disk, and again in the path URI.
    keyed_images = images.select(
        _percent_decode(_percent_decode(regexp_extract(path, key_regex, 1))).alias(
            "split"
        ),
        regexp_extract(path, key_regex, 2).try_cast("bigint").alias("idx"),
        file_column(),
        "*",
    )
    return keyed_images.where(col("idx").isNotNull())


def _percent_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)

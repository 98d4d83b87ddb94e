"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from receiptlens.session import session_settings

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        if base_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach"
                )
            base_dir = tempfile.mkdtemp(prefix="receiptlens-")
        sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory to avoid recomputing it on reuse."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Spark cleans up the
    upstream shuffle files as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )

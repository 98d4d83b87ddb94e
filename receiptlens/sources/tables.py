"""Load Parquet tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [load_table(spark, data_dir, name) for name in names]

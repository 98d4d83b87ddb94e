"""Monitor OCR confidence and receipt total capture per scan day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from receiptlens.operators.profile import ocr_quality
from receiptlens.schemas import build_schema
from receiptlens.session import session_settings
from receiptlens.sources import files
from receiptlens.sources.keyed_table import KeyedTable
from receiptlens.streaming.running import start

METRIC_COLUMNS = ("receipts", "words", "low_conf_words", "checked", "captured")

# Every micro-batch commits one state file per shuffle partition, and the partition count is fixed
# when the stream first starts. The sums are already partially aggregated per task, so a cluster
# default of thousands of partitions would be wasteful.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}

_SECONDS_PER_DAY = 24 * 60 * 60
_SCHEMA = build_schema(
    scan_day=DateType(), **dict.fromkeys(METRIC_COLUMNS, LongType()), batch=LongType()
)


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _SCHEMA, key=["scan_day"], version=["batch"])


def start_daily_capture_streams(
    records: DataFrame,
    table_path: str,
    undated_path: str,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert metrics per UTC day into ``table_path``; append undated records to ``undated_path``.

    The streaming state is one small row of running sums per day, so it can be retained indefinitely
    and late records are always counted toward their scan day.
    """
    files.make_folder(records.sparkSession, table_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _table(batch_df.sparkSession, table_path).upsert(
            batch_df.withColumn("batch", lit(batch_id))
        )

    is_dated = col("scanned_at").isNotNull()
    utc_day = floor(unix_seconds("scanned_at") / _SECONDS_PER_DAY).cast("int")
    dated_df = records.where(is_dated).withColumn(
        "scan_day", date_from_unix_date(utc_day)
    )
    daily_metrics = ocr_quality(dated_df, by=["scan_day"]).select(
        "scan_day", *METRIC_COLUMNS
    )
    metrics_writer = daily_metrics.writeStream.outputMode("update").foreachBatch(
        upsert_batch
    )
    undated_writer = (
        records.where(~is_dated)
        .writeStream.format("parquet")
        .option("path", undated_path)
    )
    with session_settings(records.sparkSession, _STATE_PARTITIONS_CONF):
        return [
            start(metrics_writer, f"{checkpoint}/days", every),
            start(undated_writer, f"{checkpoint}/undated", every),
        ]


def scan_daily_capture(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest metrics for each day."""
    return _table(spark, table_path).read().drop("batch")

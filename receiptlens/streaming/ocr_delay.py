"""Match image uploads with OCR writes to flag images that miss the OCR deadline.

A stream-stream join would have to either drop late rows or keep unbounded state. Instead, keys and
timestamps are appended to an event log partitioned by day. Each micro-batch reads only the
partitions its rows can affect, however late they are, and recomputes the state of its own receipts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, TimestampType

from receiptlens.joins import filter_by_receipts
from receiptlens.operators.writes import parse_writes, valid_records
from receiptlens.schemas import (
    RECEIPT_JOIN_KEYS,
    RECEIPT_KEY_COLUMNS,
    RECEIPT_KEY_SCHEMA,
    build_schema,
)
from receiptlens.scratch import cached
from receiptlens.sources import files
from receiptlens.sources.keyed_table import KeyedTable
from receiptlens.streaming.running import start

DEADLINE = timedelta(hours=1)

_MICROSECOND = timedelta(microseconds=1)
_SECOND = timedelta(seconds=1) // _MICROSECOND
_DAY = timedelta(days=1) // _MICROSECOND

# An event is an upload or a valid write; ``at`` is its event time in epoch microseconds.
_EVENTS = build_schema(RECEIPT_KEY_SCHEMA, is_upload=BooleanType(), at=LongType())
_STATES = build_schema(
    RECEIPT_KEY_SCHEMA,
    first_written_at=TimestampType(),
    delay_seconds=LongType(),
    overdue=BooleanType(),
    batch=LongType(),
)


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/states", _STATES, key=RECEIPT_JOIN_KEYS, version=["batch"]
    )


def delay_stream(
    pictures: DataFrame,
    writes: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    deadline: timedelta = DEADLINE,
) -> StreamingQuery:
    """Track each image's first valid write within ``deadline`` of its upload, stored in ``folder``.

    An image is ``overdue`` until such a write arrives. Results depend only on event time, not on
    arrival order or batch boundaries.
    """
    deadline_us = deadline // _MICROSECOND
    log_path = f"{folder}/events"
    files.make_folder(pictures.sparkSession, _table(pictures.sparkSession, folder).path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        event_time = col("at")
        with cached(batch_df) as events:
            # A replayed batch appends duplicate events, which don't affect the earliest timestamps.
            dated_df = events.distinct().withColumn("day", _epoch_day(event_time))
            dated_df.hint("rebalance", "day").write.mode("append").partitionBy(
                "day"
            ).parquet(log_path)

            affected_days = events.select(
                explode(
                    sequence(
                        _epoch_day(event_time - deadline_us),
                        _epoch_day(event_time + deadline_us),
                    )
                )
            ).distinct()
            days = [day for (day,) in affected_days.collect()]
            if not days:
                return
            history = filter_by_receipts(_read_days(spark, log_path, days), events)
            # An upload can be evaluated only if every day partition up to its deadline was read.
            is_covered = forall(
                sequence(_epoch_day(event_time), _epoch_day(event_time + deadline_us)),
                lambda day: day.isin(days),
            )
            uploads = history.where(col("is_upload") & is_covered)
            states = _compute_image_states(
                uploads, history.where(~col("is_upload")), deadline_us
            )
            _table(spark, folder).upsert(states.withColumn("batch", lit(batch_id)))

    def to_events(df: DataFrame, time_col: str, is_upload: bool) -> DataFrame:
        return df.select(
            *RECEIPT_KEY_COLUMNS,
            lit(is_upload).alias("is_upload"),
            unix_micros(time_col).alias("at"),
        )

    event_stream = to_events(pictures, "uploaded_at", True).unionByName(
        to_events(valid_records(parse_writes(writes)), "written_at", False)
    )
    return start(event_stream.writeStream.foreachBatch(upsert_batch), checkpoint, every)


def _epoch_day(at: Column) -> Column:
    return call_function("div", at - pmod(at, _DAY), lit(_DAY))


def _read_days(spark: SparkSession, log: str, days: list[int]) -> DataFrame:
    paths = (f"{log}/day={day}" for day in days)
    return spark.read.schema(_EVENTS).parquet(
        *(p for p in paths if files.exists(spark, p))
    )


def _compute_image_states(
    uploads: DataFrame, writes: DataFrame, deadline_us: int
) -> DataFrame:
    uploads = uploads.groupBy(*RECEIPT_JOIN_KEYS).agg(F.min("at").alias("uploaded"))
    delay = col("at") - col("uploaded")
    min_delay = col("shortest")
    return (
        uploads.join(
            writes.select(*RECEIPT_KEY_COLUMNS, "at"), RECEIPT_JOIN_KEYS, "left"
        )
        .groupBy(*RECEIPT_JOIN_KEYS, "uploaded")
        .agg(F.min(when(delay.between(0, deadline_us), delay)).alias("shortest"))
        .select(
            *RECEIPT_KEY_COLUMNS,
            timestamp_micros(col("uploaded") + min_delay).alias("first_written_at"),
            floor(min_delay / _SECOND).alias("delay_seconds"),
            min_delay.isNull().alias("overdue"),
        )
    )


def read_ocr_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current OCR delay and overdue status of each image."""
    return _table(spark, folder).read().drop("batch")

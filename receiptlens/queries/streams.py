"""Queries that backfill the streaming jobs from a data directory.

Each table is replayed into an inbox directory in several batches. After each batch, the job resumes
from its checkpoint and stops once all available data is processed, as it would under a scheduler.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from receiptlens.plans.ocr import stored_records
from receiptlens.queries import shared_sql as sql
from receiptlens.queries.pictures import load_default_engine, load_images_and_engine
from receiptlens.queries.scoring import load_default_tagger
from receiptlens.schemas import RECEIPT_KEY_COLUMNS, TABLE_SCHEMAS, WORD_KEY_COLUMNS
from receiptlens.scratch import new_scratch_path
from receiptlens.sources.images import write_image_files
from receiptlens.sources.ocr_json import OcrFolder
from receiptlens.sources.stores import scan_labeled_parquet
from receiptlens.sources.tables import load_table
from receiptlens.streaming import daily_capture, ocr_delay, picture_totals, predictions
from receiptlens.streaming.inbox import read_inbox, replay
from receiptlens.streaming.labeling import labeling_stream
from receiptlens.streaming.ocr import ocr_stream
from receiptlens.streaming.running import await_queries

NUM_INPUT_BATCHES = 3


def _replay_table_as_stream(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Replay a table into an inbox directory, yielding a streaming DataFrame after each batch."""
    inbox_dir = new_scratch_path(spark, "inbox")
    key_columns = ["write_id"] if table == "ocr_files" else RECEIPT_KEY_COLUMNS
    for _ in replay(
        load_table(spark, data_dir, table), inbox_dir, key_columns, NUM_INPUT_BATCHES
    ):
        yield read_inbox(spark, inbox_dir, TABLE_SCHEMAS[table])


def stream_ocr_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on images as they arrive, and return the stored records and failed attempts."""
    job_dir = new_scratch_path(spark, "ocr-stream")
    engine = load_default_engine(spark, data_dir)
    folder = OcrFolder(spark, f"{job_dir}/ocr")
    for images in _replay_table_as_stream(spark, data_dir, "receipt_images"):
        await_queries(ocr_stream(images, folder.path, engine, f"{job_dir}/checkpoint"))
    results = stored_records(folder).unionByName(
        folder.failed_attempts(), allowMissingColumns=True
    )
    return results.select(
        *RECEIPT_KEY_COLUMNS,
        col("error").isNull().alias("readable"),
        col("ocr.text").alias("texts"),
        col("ocr.conf").alias("confs"),
        "ground_truth",
    )


def stream_picture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract OCR records and totals from image files as they arrive, and return the totals."""
    inbox_dir = new_scratch_path(spark, "inbox")
    job_dir = new_scratch_path(spark, "picture-stream")
    images, engine = load_images_and_engine(spark, data_dir)
    tagger = load_default_tagger(spark, data_dir)
    batch_id_col = pmod(xxhash64(*RECEIPT_KEY_COLUMNS), NUM_INPUT_BATCHES)
    for batch_id in range(NUM_INPUT_BATCHES):
        write_image_files(images.where(batch_id_col == batch_id), inbox_dir)
        picture_totals.run_image_pipeline(spark, inbox_dir, engine, tagger, job_dir)
    return picture_totals.read_image_totals(spark, f"{job_dir}/totals")


def stream_labeled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the labeled words as raw OCR files arrive, and return them."""
    job_dir = new_scratch_path(spark, "labeling-stream")
    stream_dirs = f"{job_dir}/labeled", f"{job_dir}/quarantine", f"{job_dir}/checkpoint"
    for writes in _replay_table_as_stream(spark, data_dir, "ocr_files"):
        await_queries(labeling_stream(writes, *stream_dirs))
    words = scan_labeled_parquet(spark, f"{job_dir}/labeled")
    return words.select(*WORD_KEY_COLUMNS, "text", "conf", "label", "write_id")


STREAM_LABELED_WORDS_SQL = f"""
WITH {sql.WRITES_CTE}, {sql.build_totals_cte("current_records")}, {sql.build_words_cte("totals")}
SELECT split, idx, pos, text, conf, {sql.WEAK_LABEL_EXPR} AS label, write_id FROM words
"""


def stream_daily_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confidence and capture metrics by scan date as records arrive, and return them."""
    job_dir = new_scratch_path(spark, "daily-stream")
    stream_dirs = f"{job_dir}/days", f"{job_dir}/undated", f"{job_dir}/checkpoint"
    for records in _replay_table_as_stream(spark, data_dir, "ocr_records"):
        await_queries(*daily_capture.start_daily_capture_streams(records, *stream_dirs))
    return daily_capture.scan_daily_capture(spark, f"{job_dir}/days")


STREAM_DAILY_CAPTURE_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, count(*) AS receipts,
  sum(n_words)::BIGINT AS words, sum(n_low)::BIGINT AS low_conf_words,
  count(true_total) AS checked, count(*) FILTER (is_exact) AS captured
FROM receipts WHERE scanned_at IS NOT NULL GROUP BY scan_day
"""


def stream_predicted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one total per receipt as its record arrives, and return the stored predictions."""
    job_dir = new_scratch_path(spark, "prediction-stream")
    page_sizes = load_table(spark, data_dir, "page_sizes")
    tagger = load_default_tagger(spark, data_dir)
    output_dir = f"{job_dir}/predictions"
    checkpoint_dir = f"{job_dir}/checkpoint"
    for records in _replay_table_as_stream(spark, data_dir, "ocr_records"):
        await_queries(
            predictions.prediction_stream(
                records, page_sizes, tagger, output_dir, checkpoint_dir
            )
        )
    return predictions.read_predictions(spark, output_dir)


STREAM_PREDICTED_TOTALS_SQL = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT split, idx, status, best_text, best_score, {sql.whole_units_expr("best_text")} AS amount
FROM predictions
"""


def stream_ocr_delay(
    spark: SparkSession, data_dir: str, deadline: timedelta = ocr_delay.DEADLINE
) -> DataFrame:
    """Join the image and OCR streams and flag images that miss ``deadline`` (default: 1 hour)."""
    job_dir = new_scratch_path(spark, "delay-stream")
    checkpoint_dir = f"{job_dir}/checkpoint"
    streams = (
        _replay_table_as_stream(spark, data_dir, table)
        for table in ("receipt_images", "ocr_files")
    )
    for images, writes in zip(*streams):
        await_queries(
            ocr_delay.delay_stream(
                images, writes, job_dir, checkpoint_dir, deadline=deadline
            )
        )
    return ocr_delay.read_ocr_delays(spark, job_dir)


STREAM_OCR_DELAY_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT p.split, p.idx, min(w.written_at) AS first_written_at,
  min(epoch_us(w.written_at) - epoch_us(p.uploaded_at)) // 1000000 AS delay_seconds,
  count(w.write_id) = 0 AS overdue
FROM receipt_images p LEFT JOIN writes w ON w.split = p.split AND w.idx = p.idx AND w.valid
  AND epoch_us(w.written_at) - epoch_us(p.uploaded_at) BETWEEN 0 AND 3600000000
GROUP BY p.split, p.idx
"""

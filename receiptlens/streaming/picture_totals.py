"""Streaming pipeline from an inbox of image files to stored OCR records and totals.

Two streams are chained through the OCR folder: the first runs OCR on new files, and the second tags
the records the first has committed. OCR is the expensive step, so this avoids rerunning it when
tagging is interrupted. The output folder contains ``ocr`` (records and unreadable-file failures),
the ``totals`` table, and the ``checkpoints`` of both streams.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType

from receiptlens.operators.pictures import OcrEngine
from receiptlens.operators.scoring import Tagger
from receiptlens.plans.extraction import tag_ocr_results
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_SCHEMA, build_schema
from receiptlens.session import session_settings
from receiptlens.sources import files
from receiptlens.sources.images import SMALL_FILES_CONF
from receiptlens.sources.keyed_table import KeyedTable
from receiptlens.sources.ocr_json import line_readings
from receiptlens.streaming.inbox import read_ocr_lines, read_image_inbox
from receiptlens.streaming.ocr import ocr_stream
from receiptlens.streaming.running import start, await_queries

TOTALS_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA,
    n_words=IntegerType(),
    status=StringType(),
    best_text=StringType(),
    best_score=DoubleType(),
    amount=StringType(),
)

# An interruption loses at most one batch of OCR work.
FILES_PER_BATCH = 10_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_image_pipeline(
    spark: SparkSession,
    inbox: str,
    engine: OcrEngine,
    tagger: Tagger,
    output_path: str,
    every: str | None = None,
    pattern: str = "*.png",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Store an OCR record and a total exactly once for each new ``SPLIT/IDX.png`` in ``inbox``.

    Without ``every``, returns once all available files are processed. Files must be placed in the
    inbox atomically. File age doesn't matter, and later modifications are not detected.
    """
    images = read_image_inbox(spark, inbox, pattern, files_per_batch)
    ocr_folder = f"{output_path}/ocr"
    checkpoint_root = f"{output_path}/checkpoints"
    # Cap the parallelism of each batch's file listing job, which otherwise runs one task per file.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, SMALL_FILES_CONF | listing_conf):
        ocr_query = ocr_stream(
            images, ocr_folder, engine, f"{checkpoint_root}/ocr", every
        )
        try:
            if every is None:
                await_queries(ocr_query)
            paths = f"{output_path}/totals", f"{checkpoint_root}/totals"
            await_queries(
                ocr_query, start_totals_stream(spark, ocr_folder, tagger, *paths, every)
            )
        finally:
            ocr_query.stop()


def start_totals_stream(
    spark: SparkSession,
    ocr_folder: str,
    tagger: Tagger,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a total into ``table_path`` for each OCR result streamed to ``ocr_folder``.

    A replayed batch overwrites its own rows. Use a new table and checkpoint to reprocess all stored
    records with a different tagger without rerunning OCR.
    """
    files.make_folder(spark, table_path)

    def upsert_batch(lines: DataFrame, _batch_id: int) -> None:
        _table(lines.sparkSession, table_path).upsert(
            tag_ocr_results(line_readings(lines), tagger)
        )

    writer = read_ocr_lines(spark, ocr_folder).writeStream.foreachBatch(upsert_batch)
    return start(writer, checkpoint, every)


def read_image_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored total for each image."""
    return _table(spark, table_path).read()


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, TOTALS_SCHEMA, key=RECEIPT_JOIN_KEYS)

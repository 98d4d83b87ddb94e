"""Predict receipt totals from a stream of OCR records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType

from receiptlens.joins import filter_by_receipts
from receiptlens.operators.features import build_record_features
from receiptlens.operators.scoring import Tagger, predicted_totals, score_tokens
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_SCHEMA, build_schema
from receiptlens.scratch import cached
from receiptlens.sources import files
from receiptlens.sources.keyed_table import KeyedTable
from receiptlens.streaming.running import start

PREDICTIONS_SCHEMA = build_schema(
    RECEIPT_KEY_SCHEMA,
    status=StringType(),
    best_text=StringType(),
    best_score=DoubleType(),
    amount=StringType(),
)


def prediction_stream(
    records: DataFrame,
    image_sizes: DataFrame,
    tagger: Tagger,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one prediction per incoming record into ``table_path``.

    Each batch is committed atomically, and a batch replayed after a restart overwrites its own
    rows. ``image_sizes`` is a static table: only files in the batch's receipt key range are read,
    and only rows for the batch's receipts are joined.
    """
    files.make_folder(records.sparkSession, table_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            features = build_record_features(
                batch_df, filter_by_receipts(image_sizes, batch_df)
            )
            _table(batch_df.sparkSession, table_path).upsert(
                predicted_totals(score_tokens(features, tagger))
            )

    return start(records.writeStream.foreachBatch(upsert_batch), checkpoint, every)


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all stored predictions."""
    return _table(spark, table_path).read()


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, PREDICTIONS_SCHEMA, key=RECEIPT_JOIN_KEYS)

"""Incrementally update labeled words, handling late, duplicate and updated OCR writes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from receiptlens.operators.tokens import build_word_upserts
from receiptlens.operators.writes import current_records, invalid_writes, parse_writes
from receiptlens.scratch import cached
from receiptlens.sources import files
from receiptlens.sources.stores import add_to_quarantine, open_labeled_store
from receiptlens.streaming.running import start


def labeling_stream(
    writes: DataFrame,
    labeled_folder: str,
    quarantine_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the words of each valid write into ``labeled_folder`` and quarantine invalid writes.

    The store resolves each receipt to its latest write regardless of arrival order. The stream is
    therefore stateless, never reads the store, and can safely replay a batch after a restart.
    """
    files.make_folder(writes.sparkSession, labeled_folder)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as parsed_writes:
            add_to_quarantine(invalid_writes(parsed_writes), quarantine_path)
            words = build_word_upserts(current_records(parsed_writes))
            open_labeled_store(batch_df.sparkSession, labeled_folder).upsert(words)

    return start(
        parse_writes(writes).writeStream.foreachBatch(upsert_batch), checkpoint, every
    )

"""Data quality reports on stored data, for review before training a model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from receiptlens.operators import coverage, examples, profile
from receiptlens.scratch import checkpoint_dataframe
from receiptlens.sources.stores import scan_ocr_store

log = logging.getLogger(__name__)


def report_capture_rate(spark: SparkSession, store: str) -> DataFrame:
    """Report the share of annotated totals captured by OCR for each split of the OCR store."""
    return coverage.capture_rate(scan_ocr_store(spark, store))


def report_corpus(spark: SparkSession, store: str) -> DataFrame:
    """Report size, confidence, word count and total amount statistics per OCR store split."""
    return profile.corpus_report(scan_ocr_store(spark, store))


def check_examples(labeled: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """Return the receipts that would break training, and log the count per violation type.

    Clamping should fix every off-grid box, so any that remain raise a ``RuntimeError``.
    """
    invalid_receipts = checkpoint_dataframe(
        examples.validate_examples(labeled, page_sizes)
    )
    violation_cols = (
        "bad_label_words",
        "off_grid_words",
        "no_box_words",
        "off_grid_after_clamping",
    )
    n_bad_labels, n_off_grid, n_missing_box, n_still_off_grid = invalid_receipts.agg(
        *(count_if(col(column) > 0) for column in violation_cols)
    ).first()
    if n_still_off_grid:
        raise RuntimeError(
            f"{n_still_off_grid} receipts have boxes off the grid even after clamping"
        )
    log.info(
        "%d receipts have bad labels, %d have words without a box, %d have off-grid boxes; "
        "no box is off the grid after clamping",
        n_bad_labels,
        n_missing_box,
        n_off_grid,
    )
    return invalid_receipts.drop("off_grid_after_clamping")

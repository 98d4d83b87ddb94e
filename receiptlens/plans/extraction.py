"""Extract totals from images with an existing tagger, or train and evaluate one end to end."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from receiptlens.functions.ratios import percent
from receiptlens.operators.features import build_record_features
from receiptlens.operators.folds import TEST
from receiptlens.operators.metrics import confusion_count_aggs, precision_recall_f1
from receiptlens.operators.pictures import OcrEngine, ocr_images
from receiptlens.operators.scoring import Tagger, predicted_totals, score_tokens
from receiptlens.plans.labeling import label_and_count
from receiptlens.plans.ocr import run_ocr
from receiptlens.plans.training import (
    DEFAULT_TRAINING_SETTINGS,
    TrainingSettings,
    train_and_save,
)
from receiptlens.sources.models import load_tagger
from receiptlens.sources.ocr_json import OcrFolder
from receiptlens.sources.stores import scan_labeled_parquet


def tag_images(images: DataFrame, engine: OcrEngine, tagger: Tagger) -> DataFrame:
    """Return one row per image with the words tagged as its total. Annotations are not read.

    An invalid file gets the status ``unreadable`` and a null ``n_words``. Persistent recogniser
    errors fail the job instead, so a valid image is never reported as unreadable.
    """
    return tag_ocr_results(ocr_images(images, engine, keep=()), tagger)


def tag_ocr_results(ocr_results: DataFrame, tagger: Tagger) -> DataFrame:
    """Tag totals in existing OCR results, with the same output as :func:`tag_images`."""
    ocr_results = ocr_results.withColumn("read", col("ocr").isNotNull())
    scored = score_tokens(build_record_features(ocr_results, keep=["read"]), tagger)
    has_ocr = col("read")
    overrides = {
        "n_words": when(has_ocr, col("n_words")),
        "status": when(has_ocr, col("status")).otherwise("unreadable"),
    }
    return predicted_totals(scored, keep=["read"]).withColumns(overrides).drop("read")


def extract_totals(images: DataFrame, engine: OcrEngine, model_dir: str) -> DataFrame:
    """Run :func:`tag_images` with the tagger saved in ``model_dir``."""
    return tag_images(images, engine, load_tagger(images.sparkSession, model_dir))


def run_end_to_end_pipeline(
    images: DataFrame,
    engine: OcrEngine,
    base_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Run OCR, labeling, training and evaluation; report the OCR capture rate and test metrics.

    Each stage reads the previous stage's output under ``base_dir``: ``ocr``, ``labeled`` and
    ``model``. A restart skips completed OCR. If the recogniser fails on any image, the job stops
    after the OCR stage, so metrics are never computed from incomplete OCR results.
    """
    spark = images.sparkSession
    ocr = OcrFolder(spark, f"{base_dir}/ocr")
    labeled_dir = f"{base_dir}/labeled"
    model_dir = f"{base_dir}/model"

    if n_unrecognised := run_ocr(images, ocr.path, engine).unrecognised:
        raise RuntimeError(
            f"the recogniser failed on {n_unrecognised} pictures; see {ocr.path}"
        )
    corpus_counts = label_and_count(ocr, labeled_dir, f"{base_dir}/quarantine")
    training_run = train_and_save(
        scan_labeled_parquet(spark, labeled_dir), ocr.page_sizes(), model_dir, settings
    )
    test_words = training_run.words.where(training_run.folds.column == TEST)
    scored = score_tokens(test_words, load_tagger(spark, model_dir).score_terms)

    counts = {
        "images": images.count(),
        "recognised": corpus_counts.receipts,
        "words": corpus_counts.words,
        "checked": corpus_counts.parsed_totals,
        "captured": sum(training_run.folds.sizes.values()),
    }
    count_cols = {name: lit(count).cast("bigint") for name, count in counts.items()}
    return precision_recall_f1(scored.agg(*confusion_count_aggs())).select(
        *(count.alias(name) for name, count in count_cols.items()),
        percent(count_cols["captured"], count_cols["checked"]).alias("capture_pct"),
        lit(training_run.folds.sizes[TEST]).cast("bigint").alias("test_receipts"),
        "precision",
        "recall",
        "f1",
    )

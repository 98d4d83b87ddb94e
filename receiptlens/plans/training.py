"""Training, saving and evaluating the total tagger."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if

from receiptlens.functions.labels import TOTAL, tag
from receiptlens.joins import filter_by_receipts
from receiptlens.operators.examples import get_trainable_keys
from receiptlens.operators.features import build_trainable_features
from receiptlens.operators.folds import (
    HELD_OUT_FRACTION,
    SEED,
    TEST,
    TRAIN,
    Folds,
    hold_out,
)
from receiptlens.operators.metrics import confusion_counts, precision_recall_f1
from receiptlens.operators.scoring import score_tokens
from receiptlens.operators.tagger import (
    EPOCHS,
    TOTAL_WEIGHT,
    WIDTH,
    TrainedTagger,
    add_terms,
    train_tagger,
)
from receiptlens.schemas import RECEIPT_JOIN_KEYS, WORD_KEY_COLUMNS
from receiptlens.scratch import create_small_dataframe, materialize_as_parquet
from receiptlens.sources import models
from receiptlens.sources.stores import scan_labeled_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split settings and tagger hyperparameters."""

    total_weight: float = TOTAL_WEIGHT
    epochs: int = EPOCHS
    held_out_fraction: float = HELD_OUT_FRACTION
    seed: int = SEED
    width: int = WIDTH


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


class FitResult(NamedTuple):
    """A fitted tagger, its folds, and the :func:`prepare_training_words` output for both folds."""

    tagger: TrainedTagger
    folds: Folds
    words: DataFrame


def prepare_training_words(
    labeled_words: DataFrame, page_sizes: DataFrame
) -> DataFrame:
    """Materialize ``label`` and ``terms`` for words of trainable receipts to avoid recomputation."""
    words = add_terms(build_trainable_features(labeled_words, page_sizes))
    return materialize_as_parquet(
        words.select(*WORD_KEY_COLUMNS, "label", "terms"), "terms"
    )


def fit_train_fold(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> FitResult:
    """Split trainable receipts into train and test folds and fit a tagger on the train fold."""
    words = prepare_training_words(labeled_words, page_sizes)
    folds = hold_out(
        get_trainable_keys(words), settings.held_out_fraction, settings.seed
    )
    log.info("%d train and %d test receipts", folds.sizes[TRAIN], folds.sizes[TEST])
    train_words = words.where(folds.column == TRAIN)
    tagger = train_tagger(
        train_words, settings.total_weight, settings.epochs, settings.width
    )
    return FitResult(tagger, folds, words)


def train_and_save(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> FitResult:
    """Run :func:`fit_train_fold` and overwrite the model in ``model_folder``."""
    result = fit_train_fold(labeled_words, page_sizes, settings)
    held_out_keys = get_trainable_keys(result.words.where(result.folds.column == TEST))
    models.save_tagger(result.tagger, held_out_keys, model_folder)
    log.info("saved the tagger to %s", model_folder)
    return result


def train_if_absent(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> None:
    """Run :func:`train_and_save` unless ``model_folder`` already contains a complete model."""
    if not models.has_model(labeled_words.sparkSession, model_folder):
        train_and_save(labeled_words, page_sizes, model_folder, settings)


def train_total_tagger(
    spark: SparkSession,
    labeled_folder: str,
    page_sizes: DataFrame,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train and save a tagger, then reload it and tag every word of the trainable receipts.

    Raises ``RuntimeError`` if reloading changes the tagger's preprocessing or any prediction.
    """
    labeled_words = scan_labeled_parquet(spark, labeled_folder)
    fitted, folds, words = train_and_save(
        labeled_words, page_sizes, model_folder, settings
    )
    reloaded = models.load_tagger(spark, model_folder)
    if reloaded.statement != fitted.statement:
        raise RuntimeError(
            f"reloading the tagger from {model_folder} changed its preprocessing"
        )

    fitted_tag, reloaded_tag = (
        tag(tagger.score(col("terms")) > 0) for tagger in (fitted, reloaded)
    )
    predictions = words.withColumns(
        {"fold": folds.column, "predicted": reloaded_tag, "before": fitted_tag}
    )
    observation = Observation()
    is_changed = col("predicted") != col("before")
    observed = predictions.observe(observation, count_if(is_changed).alias("changed"))
    tagged_words = materialize_as_parquet(observed.drop("terms", "before"), "tags")
    if changed_count := observation.get["changed"]:
        raise RuntimeError(
            f"reloading the tagger from {model_folder} changed {changed_count} tags"
        )
    return tagged_words


def evaluate_total_tagger(
    spark: SparkSession,
    labeled_folder: str,
    page_sizes: DataFrame,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Compute word-level metrics for the saved tagger on its original held-out receipts.

    The result includes overall and trainable receipt counts, because the metrics exclude receipts
    whose total OCR missed. ``settings`` is used only if no saved model exists.
    """
    labeled_words = scan_labeled_parquet(spark, labeled_folder)
    train_if_absent(labeled_words, page_sizes, model_folder, settings)
    tagger = models.load_tagger(spark, model_folder)
    test_words = filter_by_receipts(
        labeled_words, models.scan_held_out(spark, model_folder)
    )
    counts = confusion_counts(
        score_tokens(build_trainable_features(test_words, page_sizes), tagger)
    )
    receipt_counts = (
        labeled_words.groupBy(*RECEIPT_JOIN_KEYS)
        .agg(bool_or(col("label") == TOTAL).alias("trainable"))
        .agg(
            count("*").alias("receipts"),
            count_if("trainable").alias("trainable_receipts"),
        )
    )
    metrics = precision_recall_f1(counts).withColumnRenamed("receipts", "test_receipts")
    return combine_summaries(receipt_counts, metrics)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Eagerly evaluate single-row summaries and combine their columns into one row."""
    values = [value for summary in summaries for value in summary.first()]
    column_defs = [
        f"{name} {dtype}" for summary in summaries for name, dtype in summary.dtypes
    ]
    return create_small_dataframe(
        summaries[0].sparkSession, [values], ", ".join(column_defs)
    )


def compute_training_loss(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the class-weighted training loss per epoch, or nulls if the train fold is empty."""
    tagger, folds, _ = fit_train_fold(labeled_words, page_sizes, settings)
    losses = tagger.losses or [None] * settings.epochs
    rows = [
        (epoch, folds.sizes[TRAIN], loss) for epoch, loss in enumerate(losses, start=1)
    ]
    return create_small_dataframe(
        labeled_words.sparkSession,
        rows,
        "epoch int, train_receipts bigint, loss double",
    )

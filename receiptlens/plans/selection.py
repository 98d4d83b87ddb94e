"""Model selection: class weight tuning and cross-validation for the tagger.

Word features are computed once and materialized as terms. Candidate models are then trained and
evaluated on those terms in parallel.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.util import inheritable_thread_target

from receiptlens.operators.examples import get_trainable_keys
from receiptlens.operators.folds import (
    TEST,
    VALIDATION,
    FoldName,
    Folds,
    hold_out_with_validation,
    k_folds,
)
from receiptlens.operators.metrics import confusion_count_aggs
from receiptlens.operators.scoring import score_tokens
from receiptlens.operators.tagger import train_tagger
from receiptlens.plans.training import (
    DEFAULT_TRAINING_SETTINGS,
    TrainingSettings,
    prepare_training_words,
)
from receiptlens.scratch import create_small_dataframe

CANDIDATE_WEIGHTS = (1, 5, 15, 30)

_PARALLEL_FITS = 5


class _TrialConfig(NamedTuple):
    measured_fold: FoldName
    total_weight: float


class _TrialResult(NamedTuple):
    tp: int
    fp: int
    fn: int
    f1: float


def tune_class_weight(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    weights: Sequence[int] = CANDIDATE_WEIGHTS,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return validation metrics for each class weight and flag the one with the highest F1.

    Ties go to the smallest weight. Validation receipts are drawn from the train fold, so the test
    fold stays unseen.
    """
    words = prepare_training_words(labeled_words, page_sizes)
    folds = hold_out_with_validation(
        get_trainable_keys(words), settings.held_out_fraction, settings.seed
    )
    trials = [_TrialConfig(VALIDATION, weight) for weight in sorted(weights)]
    results = _run_trials(trials, words.where(folds.column != TEST), folds, settings)
    best_trial = max(trials, key=lambda trial: results[trial].f1)
    return create_small_dataframe(
        labeled_words.sparkSession,
        [
            (
                trial.total_weight,
                folds.sizes[VALIDATION],
                *results[trial],
                trial == best_trial,
            )
            for trial in trials
        ],
        "total_weight int, validation_receipts bigint, tp bigint, fp bigint, fn bigint, "
        "f1 double, chosen boolean",
    )


def cross_validate_tagger(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    k: int = 5,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return k-fold cross-validation metrics per fold, testing each trainable receipt once."""
    words = prepare_training_words(labeled_words, page_sizes)
    folds = k_folds(get_trainable_keys(words), k, settings.seed)
    trials = [_TrialConfig(fold, settings.total_weight) for fold in folds.sizes]
    results = _run_trials(trials, words, folds, settings)
    return create_small_dataframe(
        labeled_words.sparkSession,
        [(fold, folds.sizes[fold], *result) for (fold, _), result in results.items()],
        "fold int, test_receipts bigint, tp bigint, fp bigint, fn bigint, f1 double",
    )


def _run_trials(
    trials: Sequence[_TrialConfig],
    words: DataFrame,
    folds: Folds,
    settings: TrainingSettings,
) -> dict[_TrialConfig, _TrialResult]:
    """Run trials in parallel, evaluating each on its held-out fold after training on the rest."""

    @inheritable_thread_target(words.sparkSession)
    def run_trial(trial: _TrialConfig) -> _TrialResult:
        is_eval_fold = folds.column == trial.measured_fold
        train_words = words.where(~is_eval_fold)
        tagger = train_tagger(
            train_words, trial.total_weight, settings.epochs, settings.width
        )
        scored_words = score_tokens(words.where(is_eval_fold), tagger.score_terms)
        tp, fp, fn = scored_words.agg(*confusion_count_aggs()).first()
        return _TrialResult(tp, fp, fn, 2 * tp / (2 * tp + fp + fn) if tp else 0.0)

    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        return dict(zip(trials, pool.map(run_trial, trials)))

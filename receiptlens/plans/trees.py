"""Training the boosted-tree tagger as a challenger to the current model."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from receiptlens.functions.labels import TOTAL, tag
from receiptlens.joins import join_receipt_columns
from receiptlens.operators.features import build_trainable_features
from receiptlens.operators.folds import TEST, TRAIN
from receiptlens.operators.metrics import confusion_count_aggs, precision_recall_f1
from receiptlens.operators.trees import TreeSettings, TreeTagger, train_trees
from receiptlens.plans.training import train_if_absent
from receiptlens.schemas import WORD_KEY_COLUMNS
from receiptlens.scratch import materialize_as_parquet
from receiptlens.sources import files, models
from receiptlens.sources.stores import scan_labeled_parquet

log = logging.getLogger(__name__)


def train_challenger(
    labeled_words: DataFrame,
    page_sizes: DataFrame,
    current_folder: str,
    tree_folder: str,
    settings: TreeSettings = TreeSettings(),
) -> tuple[TreeTagger, DataFrame]:
    """Train and save a tree tagger using the same holdout set as the current model.

    The current model is trained first if missing and is otherwise left unchanged. Returns the tree
    tagger and the word features of all trainable receipts, with a ``fold`` column.
    """
    spark = labeled_words.sparkSession
    if files.qualify_path(spark, current_folder) == files.qualify_path(
        spark, tree_folder
    ):
        raise ValueError(
            "the trees need a folder of their own, or they would replace the model"
        )
    train_if_absent(labeled_words, page_sizes, current_folder)
    held_out_keys = models.scan_held_out(spark, current_folder)
    test_fold = held_out_keys.distinct().withColumn("fold", lit(TEST))
    words = join_receipt_columns(
        build_trainable_features(labeled_words, page_sizes), test_fold, "fold"
    ).fillna({"fold": TRAIN})
    words = materialize_as_parquet(words, "words")
    tree_tagger = train_trees(words.where(col("fold") == TRAIN), settings)
    models.save_tagger(tree_tagger, held_out_keys, tree_folder)
    log.info("saved the trees to %s", tree_folder)
    return tree_tagger, words


def compare_tree_tagger(
    spark: SparkSession,
    labeled_folder: str,
    page_sizes: DataFrame,
    current_folder: str,
    tree_folder: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run :func:`train_challenger`, then tag its words with the current and reloaded tree models.

    Logs test metrics for both models. Raises ``RuntimeError`` if reloading the tree model changes
    any prediction.
    """
    labeled_words = scan_labeled_parquet(spark, labeled_folder)
    fitted, words = train_challenger(
        labeled_words, page_sizes, current_folder, tree_folder, settings
    )
    taggers = {
        "current_predicted": models.load_tagger(spark, current_folder),
        "tree_predicted": models.load_tagger(spark, tree_folder),
    }
    for column_name, tagger in {**taggers, "before": fitted}.items():
        words = (
            tagger(words).withColumn(column_name, tag(col("score") > 0)).drop("score")
        )

    observation = Observation()
    is_changed = col("tree_predicted") != col("before")
    observed = words.observe(observation, count_if(is_changed).alias("changed"))
    predictions = materialize_as_parquet(
        observed.select(*WORD_KEY_COLUMNS, "label", "fold", *taggers), "tags"
    )
    if changed_count := observation.get["changed"]:
        raise RuntimeError(
            f"reloading the trees from {tree_folder} changed {changed_count} tags"
        )
    for metrics in (
        compute_model_metrics(predictions)
        .select("model", "precision", "recall", "f1")
        .collect()
    ):
        log.info(
            "%s model on the test words: precision %.3f, recall %.3f, F1 %.3f", *metrics
        )
    return predictions


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute test metrics per ``model`` from the output of :func:`compare_tree_tagger`."""
    tag_columns = [
        col(f"{model}_predicted").alias(model) for model in ("current", "tree")
    ]
    test_predictions = predictions.where(col("fold") == TEST).unpivot(
        "label", tag_columns, "model", "tag"
    )
    return precision_recall_f1(
        test_predictions.groupBy("model").agg(
            *confusion_count_aggs(col("tag") == TOTAL)
        )
    )

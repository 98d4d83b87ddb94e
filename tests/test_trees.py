"""Test the boosted-tree tagger and its comparison with the linear tagger on held-out receipts."""

import logging
from dataclasses import replace

import pytest

from receiptlens.operators.features import layout_features, build_trainable_features
from receiptlens.operators.scoring import score_tokens
from receiptlens.operators.trees import TreeSettings, train_trees
from receiptlens.plans import trees
from receiptlens.sources.tables import load_table, load_tables, table_path
from tests.helpers import assert_same_rows

SMALL_TREE_SETTINGS = TreeSettings(trees=2, depth=3)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return [str(tmp_path_factory.mktemp(name)) for name in ("current", "trees")]


@pytest.fixture(scope="module")
def words(spark, small_dir):
    return build_trainable_features(
        *load_tables(spark, small_dir, "labeled_words", "page_sizes")
    )


def test_tree_training_is_independent_of_partitioning(words):
    tagger_a, tagger_b = (
        train_trees(words.repartition(num_partitions), SMALL_TREE_SETTINGS)
        for num_partitions in (1, 5)
    )
    assert tagger_a.importances() == pytest.approx(tagger_b.importances())
    assert_same_rows(tagger_a(words).collect(), tagger_b(words).collect())


def test_higher_class_weight_increases_total_predictions(words):
    taggers = (
        train_trees(words, replace(SMALL_TREE_SETTINGS, depth=1, total_weight=weight))
        for weight in (0.1, 15)
    )
    low_weight_count, high_weight_count = (
        tagger(words).where("score > 0").count() for tagger in taggers
    )
    assert low_weight_count < high_weight_count


def test_compare_tree_tagger_handles_edge_cases_and_logs_both_scores(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "receiptlens")
    inputs = table_path(awkward_dir, "labeled_words"), load_table(
        spark, awkward_dir, "page_sizes"
    )
    comparison_df = trees.compare_tree_tagger(
        spark, *inputs, f"{tmp_path}/a", f"{tmp_path}/b", SMALL_TREE_SETTINGS
    )
    assert {row.tree_predicted for row in comparison_df.collect()} == {"TOTAL", "OTHER"}
    assert (
        "tree model on the test words" in caplog.text
        and "current model on" in caplog.text
    )
    with pytest.raises(ValueError, match="folder of their own"):
        trees.compare_tree_tagger(spark, *inputs, f"{tmp_path}/a", f"{tmp_path}/a/")

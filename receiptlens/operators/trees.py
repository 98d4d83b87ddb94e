"""Gradient-boosted tree tagger: one MLlib pipeline that scores word features entirely in the JVM.

It derives the same terms as the linear tagger. Their cardinality is too high for tree splits, so
each term is hashed and target-encoded: replaced by the rate at which words with that term were
totals. The trees model interactions between these rates and page position; a linear model can't.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, pmod, when, xxhash64

from receiptlens.functions.boxes import EDGES
from receiptlens.functions.labels import CLASSES, label_ids
from receiptlens.operators.folds import SEED
from receiptlens.operators.tagger import TERM_KINDS, TOTAL_WEIGHT, WORD_TERMS
from receiptlens.schemas import RECEIPT_KEY_COLUMNS
from receiptlens.scratch import checkpoint_dataframe, materialize_as_parquet

_NUMERIC_FEATURES = (*EDGES, "amount_rank")
FEATURES = (*TERM_KINDS, *_NUMERIC_FEATURES)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the tree ensemble.

    Terms are hashed into ``width`` buckets, which bounds the model size. Each bucket's rate is
    smoothed toward the global prior with a pseudo-count of ``smoothing`` words. Training uses
    out-of-fold encoding over ``folds`` folds of receipts to prevent target leakage: otherwise a
    rare term's rate would be little more than the word's own label.
    """

    total_weight: float = TOTAL_WEIGHT
    seed: int = SEED
    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    width: int = 1 << 15
    smoothing: float = 5.0
    folds: int = 4


@dataclass(frozen=True)
class TreeTagger:
    """A tagger whose ``pipeline`` contains the preprocessing stages and the fitted trees."""

    pipeline: PipelineModel

    def __call__(self, words: DataFrame) -> DataFrame:
        margins = vector_to_array(col("_margins"))
        scored = self.pipeline.transform(words)
        return scored.select(*words.columns, (margins[1] - margins[0]).alias("score"))

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances, or an empty dict if no trees were fitted."""
        model = self.pipeline.stages[-1]
        if not isinstance(model, GBTClassificationModel):
            return {}
        return dict(zip(FEATURES, model.featureImportances.toArray().tolist()))


def train_trees(
    words: DataFrame, settings: TreeSettings = TreeSettings()
) -> TreeTagger:
    """Fit a tagger on ``words``, a DataFrame of word features with a ``label`` column.

    Labels other than TOTAL and OTHER are ignored. With no training rows, the tagger always predicts
    OTHER. Words with identical features and label are aggregated into one weighted row.
    """
    feature_stages = [
        SQLTransformer(statement=WORD_TERMS.format(words="__THIS__")),
        _build_hashing_stage(settings),
    ]
    labeled = (
        PipelineModel(feature_stages)
        .transform(words)
        .where(col("label").isin(*CLASSES))
    )
    fold = pmod(
        xxhash64(lit(settings.seed), *RECEIPT_KEY_COLUMNS), settings.folds
    ).alias("_fold")
    hashed = labeled.select(
        "_places", "_measures", label_ids(col("label")).alias("_label"), fold
    )
    hashed = materialize_as_parquet(hashed, "terms")
    counts = _count_terms(hashed, settings)
    if not counts.any():
        zero_margins = VectorAssembler(
            inputCols=["_zero", "_zero"], outputCol="_margins"
        )
        return TreeTagger(
            PipelineModel([_build_add_columns_stage(["0d AS _zero"]), zero_margins])
        )

    global_counts = counts.sum(axis=0)
    encoded_folds = (
        _build_target_encoder(global_counts - fold_counts, settings).transform(
            hashed.where(col("_fold") == fold_id)
        )
        for fold_id, fold_counts in enumerate(counts)
    )
    # Each level of each tree runs a job, so truncate the lineage to keep it out of every task.
    examples = checkpoint_dataframe(
        _aggregate_weighted_rows(reduce(DataFrame.unionByName, encoded_folds), settings)
    )
    boosting_stages = _build_boosting_pipeline(settings).fit(examples).stages
    return TreeTagger(
        PipelineModel(
            [
                *feature_stages,
                _build_target_encoder(global_counts, settings),
                *boosting_stages,
            ]
        )
    )


def _build_add_columns_stage(expressions: Iterable[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def _build_hashing_stage(settings: TreeSettings) -> SQLTransformer:
    """Build the hashing stage. Words without digits can't be totals, so all get null numeric features."""
    numeric_sql = ", ".join(
        f"if(n_digits > 0, {name}, NULL)" for name in _NUMERIC_FEATURES
    )
    buckets_sql = f"transform(terms, term -> pmod(hash(term), {settings.width}))"
    return _build_add_columns_stage(
        [f"{buckets_sql} AS _places", f"array({numeric_sql}) AS _measures"]
    )


def _count_terms(hashed: DataFrame, settings: TreeSettings) -> np.ndarray:
    """Count words by fold, class and term hash bucket."""
    terms = hashed.select("_fold", "_label", explode("_places"))
    *indices, word_counts = (
        column.to_numpy() for column in terms.groupBy(*terms.columns).count().toArrow()
    )
    counts = np.zeros((settings.folds, len(CLASSES), settings.width))
    counts[*indices] = word_counts
    return counts


def _build_target_encoder(counts: np.ndarray, settings: TreeSettings) -> SQLTransformer:
    """Build a stage that looks up each term's log-odds, quantized to 128 levels, in a byte table.

    MLlib's target encoder does the same with a linear search, which takes milliseconds per word.
    """
    prior = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    negatives, positives = counts + settings.smoothing * prior
    table = (
        np.clip(64 + 8 * np.log(positives / negatives), 0, 127)
        .astype(np.uint8)
        .tobytes()
        .hex()
    )
    return _build_add_columns_stage(
        [f"transform(_places, it -> ascii(substring(X'{table}', it + 1, 1))) AS _rates"]
    )


def _aggregate_weighted_rows(encoded: DataFrame, settings: TreeSettings) -> DataFrame:
    """Aggregate duplicate rows into a ``_weight``, then partition and sort deterministically.

    MLlib picks split thresholds from a sample of each partition. A deterministic layout makes the
    trees independent of how the input was stored and of which rows were filtered out.
    """
    spark = encoded.sparkSession
    columns = ["_rates", "_measures", "_label"]
    partition_counts = spark.sparkContext.defaultParallelism, spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    class_weight = when(col("_label") == 1, float(settings.total_weight)).otherwise(1.0)
    return (
        encoded.groupBy(*columns)
        .agg((count("*") * class_weight).alias("_weight"))
        .repartition(max(map(int, partition_counts)), xxhash64(*columns))
        .sortWithinPartitions(*columns)
    )


def _build_boosting_pipeline(settings: TreeSettings) -> Pipeline:
    feature_exprs = [
        *(f"get(_rates, {index})" for index in range(len(TERM_KINDS))),
        *(f"get(_measures, {index})" for index in range(len(_NUMERIC_FEATURES))),
    ]
    columns = [f"_feature_{name}" for name in FEATURES]
    unpacker = _build_add_columns_stage(
        f"coalesce({expr}, -1) AS {name}" for expr, name in zip(feature_exprs, columns)
    )
    classifier = GBTClassifier(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        predictionCol="_class",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    classifier.setRawPredictionCol("_margins").setProbabilityCol("_chances")
    assembler = VectorAssembler(inputCols=columns, outputCol="_features")
    return Pipeline(stages=[unpacker, assembler, classifier])

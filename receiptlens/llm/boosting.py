"""Train gradient-boosted trees with MLlib and compile them to a SQL expression for inference."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from receiptlens.scratch import new_scratch_path


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Column:
    """Fit on rows with a boolean ``label`` and a ``weight``, and return a probability column."""
    spark = train_df.sparkSession
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    classifier = GBTClassifier(
        weightCol="weight", maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    model = classifier.fit(
        assembled_df.withColumn("label", col("label").cast("double"))
    )

    # Save the model and read it back to access the tree nodes without using private APIs.
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    node_rows = spark.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        feature = features[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        left = to_sql(tree_id, node.leftChild)
        right = to_sql(tree_id, node.rightChild)
        return f"IF(CAST(`{feature}` AS DOUBLE) <= {threshold!r}D, {left}, {right})"

    margin = sum(
        weight * expr(to_sql(i, 0)) for i, weight in enumerate(model.treeWeights)
    )
    return 1 / (1 + exp(-2 * margin))

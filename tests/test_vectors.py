"""Tests for summing per-partition vectors with tree aggregation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from receiptlens.vectors import SUMS_PER_TASK, sum_vectors

VECTOR_SIZE = 20_000


def run_vector_sum(spark, num_partitions, **options):
    """Sum vectors where each row adds id / 7 across the first half and 1 at a unique index."""

    def compute_partial_sum(batches, size=VECTOR_SIZE):
        vector = np.zeros(size)
        for ids in (batch["id"].to_numpy() for batch in batches):
            vector[: size // 2] += ids.sum() / 7
            vector[-1 - ids] += 1
        return vector

    return sum_vectors(
        spark.range(60, numPartitions=num_partitions),
        compute_partial_sum,
        VECTOR_SIZE,
        **options,
    )


@pytest.mark.parametrize(("tasks", "fan_in"), [(1, 64), (9, 64), (9, 2)])
def test_sum_is_independent_of_tree_depth(spark, tasks, fan_in):
    expected = np.repeat(
        [sum(range(60)) / 7, 0, 1], [VECTOR_SIZE // 2, VECTOR_SIZE // 2 - 60, 60]
    )
    assert np.allclose(
        run_vector_sum(spark, tasks, fan_in=fan_in), expected, rtol=1e-12
    )


def test_reducer_input_stays_bounded_with_many_map_tasks(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    shuffled_dfs = []

    def spy_repartition(df, *args):
        shuffled_dfs.append(original_repartition(df, *args).checkpoint())
        return shuffled_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    run_vector_sum(spark, 60, fan_in=3)
    assert len(shuffled_dfs) == 4 and shuffled_dfs[0].count() > 3 * 3 * SUMS_PER_TASK
    for df in shuffled_dfs:
        by_reduce_key = df.groupBy("start", "sender")
        by_partition = df.groupBy(spark_partition_id())
        assert by_reduce_key.count().agg(F.max("count")).first()[0] <= 3
        assert (
            by_partition.count().agg(F.max("count")).first()[0] <= 2 * 3 * SUMS_PER_TASK
        )


def test_empty_input_returns_zero_vector(spark):
    assert not sum_vectors(spark.range(0), lambda batches: np.zeros(5), 5).any()

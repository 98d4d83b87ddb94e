"""Tree aggregation of per-partition vectors, such as counts or gradients."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

# Each partial sum has at most FAN_IN inputs, and each task computes about SUMS_PER_TASK sums.
FAN_IN = 64
SUMS_PER_TASK = 16

_SLICE_SIZE = 8192
_SLICES_PER_BATCH = 256
_SLICE_DDL = "start bigint, sender bigint, places binary, values binary"
_SLICE_ARROW_SCHEMA = pa.schema(
    {"start": "int64", "sender": "int64", "places": "binary", "values": "binary"}
)


def sum_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: DTypeLike = np.float64,
    profile: ResourceProfile | None = None,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_fn`` returns for each partition of ``df``.

    The vectors are split into slices and tree-aggregated: each level merges the slices from
    ``fan_in`` sources until one source remains. More partitions therefore add tasks and sometimes
    another level, but never increase the input per task. Only the final sum is collected.

    ``profile`` requests accelerators for ``partition_fn`` only. Getting the partition count
    triggers any shuffle upstream of ``df``, so cache or materialize shuffled inputs first.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(dtype, copy=False).ravel()
        return _serialize_slices(
            ((i, 0), vector[i : i + _SLICE_SIZE]) for i in range(0, size, _SLICE_SIZE)
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for key, indices, values in _deserialize_slices(batches, dtype):
            if key not in sums:
                sums[key] = np.zeros(_SLICE_SIZE, dtype)
            sums[key][indices] += values
        return _serialize_slices(sums.items())

    num_slices = math.ceil(size / _SLICE_SIZE)
    num_sources = df.rdd.getNumPartitions()
    slices_df = df.mapInArrow(compute_slices, _SLICE_DDL, profile=profile)
    slices_df = slices_df.withColumn("sender", spark_partition_id().cast("bigint"))
    while num_sources > 1:
        num_sources = math.ceil(num_sources / fan_in)
        grouped_df = slices_df.withColumn("sender", floor(col("sender") / fan_in))
        num_tasks = math.ceil(num_sources * num_slices / SUMS_PER_TASK)
        slices_df = grouped_df.repartition(
            max(num_tasks, 1), "start", "sender"
        ).mapInArrow(merge_slices, _SLICE_DDL)

    total = np.zeros(num_slices * _SLICE_SIZE, dtype)
    for (start, _), indices, values in _deserialize_slices(
        slices_df.toArrow().to_batches(), dtype
    ):
        total[start : start + _SLICE_SIZE][indices] += values
    return total[:size]


def _serialize_slices(
    slices: Iterable[tuple[tuple[int, int], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialize slices to Arrow, encoding sparse ones as indices and values and omitting all-zero ones."""

    def encode_rows() -> Iterator[dict]:
        for (start, source_id), values in slices:
            key = {"start": start, "sender": source_id}
            num_nonzero = np.count_nonzero(values)
            if 3 * num_nonzero > 2 * len(values):
                yield {**key, "values": values.tobytes()}
            elif num_nonzero:
                indices = np.flatnonzero(values).astype(np.uint16)
                yield {
                    **key,
                    "places": indices.tobytes(),
                    "values": values[indices].tobytes(),
                }

    for batch_rows in batched(encode_rows(), _SLICES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), _SLICE_ARROW_SCHEMA)


def _deserialize_slices(
    batches: Iterable[pa.RecordBatch], dtype: DTypeLike
) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        values = np.frombuffer(row["values"], dtype)
        indices = (
            np.frombuffer(row["places"], np.uint16)
            if row["places"]
            else slice(len(values))
        )
        yield (row["start"], row["sender"]), indices, values

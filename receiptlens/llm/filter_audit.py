"""Audit how document filters interact by counting what each removes in every possible order.

A document's *mask* has one bit set per failed filter, and all audit metrics are derived from the
document counts per part and mask. A streaming query updates those counters as files arrive. The
duplicate filter depends on the rest of the corpus, so the streaming state tracks the canonical
(smallest) id for each text. When a smaller id arrives, the previous canonical document is
retracted from its mask's counter and recounted as a duplicate. The result doesn't depend on how
the files are ordered or batched.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    instr,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType

from receiptlens.joins import fits_broadcast
from receiptlens.llm.frames import column_or_null, split_on_whitespace
from receiptlens.schemas import build_schema
from receiptlens.scratch import new_scratch_path, materialize_as_parquet
from receiptlens.session import session_settings
from receiptlens.sources import files
from receiptlens.sources.keyed_table import KeyedTable
from receiptlens.streaming.inbox import read_table_as_stream
from receiptlens.streaming.running import start, await_queries

# The report has a row per step of each permutation, so it grows factorially with the filter count.
MAX_FILTERS = 7

# Python call overhead is far higher per key than per row, so each state key holds this many texts.
TEXTS_PER_KEY = 256

_COUNTS = ("docs", "good", "toxic")
_DELTA_FIELDS = {"part": "string", "mask": "int", **dict.fromkeys(_COUNTS, "bigint")}
_CLAIM_FIELDS = {"digest": "binary", "doc_id": "bigint", **_DELTA_FIELDS}
_COUNTERS_SCHEMA = build_schema(
    batch=LongType(),
    part=StringType(),
    mask=IntegerType(),
    **dict.fromkeys(_COUNTS, LongType()),
)

# The state has an entry per distinct text, so it is kept on disk and checkpointed incrementally.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state partition preallocates megabytes of disk, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_filters() -> dict[str, Column]:
    """Return four common filters: too short, repetitive, too much uppercase, contains symbols."""
    text = col("text")
    words = split_on_whitespace(text)
    return {
        "A": size(words) < 200,
        "B": 2 * size(array_distinct(words)).cast("bigint") < size(words),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("bigint")
        > 3 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


@dataclass(frozen=True)
class FilterAudit:
    """A streaming filter audit that stores its checkpoint and counters in ``folder``.

    ``filters`` maps a letter to the condition under which a document fails; a null result passes.
    ``copy_filter`` is the letter of the built-in duplicate filter, which fails a document if one
    with a smaller ``doc_id`` has the same text, even if that one is filtered out. Texts are
    compared by SHA-256 digest. Metrics are grouped by the column named by ``part``.

    A null text or part is treated as empty, and texts are never truncated. Every row is counted,
    including repeated rows, and rows that share a text's smallest id are not duplicates of each
    other. Rows with a null id are ignored, as are columns that no filter reads. Empty input
    produces an empty report.
    """

    spark: SparkSession
    folder: str
    filters: Mapping[str, Column]
    copy_filter: str = "E"
    part: str = "lang"

    def __post_init__(self) -> None:
        letters = self._letters
        if any(len(letter) != 1 for letter in letters) or len(set(letters)) < len(
            letters
        ):
            raise ValueError(f"each filter needs a letter of its own, not {letters}")
        if len(letters) > MAX_FILTERS:
            raise ValueError(
                f"more than {MAX_FILTERS} filters have too many orders to list"
            )

    def follow(
        self,
        docs: DataFrame,
        labels: DataFrame,
        expected_texts: int,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start counting the ``docs`` stream (``doc_id``, ``text``), resuming from any checkpoint.

        A document is good or toxic if any of its rows in the static ``labels`` (``doc_id``,
        ``quality``, ``toxic``) has a 1 in the corresponding column. The first run fixes the number
        of state keys from ``expected_texts``, the total expected across all runs.
        """
        num_keys = self._state_keys(expected_texts)
        records = self._claims(docs, labels).mapInArrow(
            _preaggregate_duplicates, _to_ddl(_CLAIM_FIELDS)
        )
        deltas = (
            records.withColumn("key", pmod(xxhash64("digest"), lit(num_keys)))
            .groupBy("key")
            .applyInPandasWithState(
                _update_dedup_state,
                _to_ddl(_DELTA_FIELDS),
                _to_ddl(
                    {
                        name: f"array<{data_type}>"
                        for name, data_type in _CLAIM_FIELDS.items()
                    }
                ),
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.upsert(_sum_deltas(batch).withColumn("batch", lit(batch_id)))

        files.make_folder(self.spark, self._table.path)
        with session_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            writer = deltas.writeStream.foreachBatch(upsert_batch)
            return start(writer, f"{self.folder}/checkpoint", trigger_interval)

    def changes(self) -> DataFrame:
        """Return the counter deltas of each ``batch``. A replayed batch is counted once."""
        return self._table.read()

    def counters(self) -> DataFrame:
        """Return the current ``docs``, ``good`` and ``toxic`` counts per ``part`` and ``mask``."""
        return _sum_deltas(self.changes()).where(col("docs") > 0)

    def report(self) -> DataFrame:
        """Return the following document counts per ``part``, ``filter_order`` and ``step``.

        ``kept``: remaining after the step. ``removed``: removed by the step, of which ``good_lost``
        are good and ``toxic_lost`` are toxic. ``redundant``: fail the step's filter but were
        removed earlier. ``unique_fails``: fail only this filter. ``shapley``: the filter's removals
        summed over all permutations; divide by the number of permutations for its Shapley value.
        """
        mask = col("mask")
        filter_bit = col("own")
        earlier_bits = col("earlier")
        fails = mask.bitwiseAND(filter_bit) > 0
        reaches_step = mask.bitwiseAND(earlier_bits) == 0
        # Each filter that a document fails is the one to remove it in an equal share of the orders.
        num_orders = lit(math.factorial(len(self._letters)))
        orders_per_filter = call_function("div", num_orders, bit_count(mask))
        metrics = {
            "kept": when(reaches_step & ~fails, col("docs")),
            "removed": when(reaches_step & fails, col("docs")),
            "redundant": when(~reaches_step & fails, col("docs")),
            "unique_fails": when(mask == filter_bit, col("docs")),
            "good_lost": when(reaches_step & fails, col("good")),
            "toxic_lost": when(reaches_step & fails, col("toxic")),
            "shapley": when(fails, col("docs") * orders_per_filter),
        }
        return (
            self._at_every_step(self.counters())
            .groupBy("part", "filter_order", "step")
            .agg(
                *(
                    zeroifnull(F.sum(value)).alias(name)
                    for name, value in metrics.items()
                )
            )
        )

    @property
    def _letters(self) -> list[str]:
        """Filter letters in bit order. The duplicate filter is bit 0, so a duplicate's mask is odd."""
        return [self.copy_filter, *self.filters]

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/counters", _COUNTERS_SCHEMA, key=["batch"]
        )

    def _state_keys(self, expected_texts: int) -> int:
        """Return the state key count, persisted on the first run so a text's key never changes."""
        path = f"{self.folder}/state-keys"
        if not files.exists(self.spark, path):
            files.write_text_atomically(
                self.spark, path, str(1 + expected_texts // TEXTS_PER_KEY)
            )
        return int(files.read_text(self.spark, path))

    def _claims(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Reduce each document to a compact record with digest, mask and labels, but no text."""
        text = coalesce(col("text").cast("string"), lit(""))
        bits = (
            when(fails, 2 << index).otherwise(0)
            for index, fails in enumerate(self.filters.values())
        )
        masks = docs.withColumn("text", text).select(
            unhex(sha2("text", 256)).alias("digest"),
            col("doc_id").cast("bigint"),
            coalesce(column_or_null(docs, self.part), lit("")).alias("part"),
            sum(bits, lit(0)).alias("mask"),
            lit(1).cast("bigint").alias("docs"),
        )
        doc_labels = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
            F.max((col("quality") == 1).cast("bigint")).alias("good"),
            F.max((col("toxic") == 1).cast("bigint")).alias("toxic"),
        )
        doc_labels = materialize_as_parquet(doc_labels, "marks")
        if fits_broadcast(doc_labels):
            doc_labels = broadcast(doc_labels)
        labelled = masks.where(col("doc_id").isNotNull()).join(
            doc_labels, "doc_id", "left"
        )
        return labelled.fillna(0, ["good", "toxic"]).select(*_CLAIM_FIELDS)

    def _at_every_step(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per filter order and step.

        ``own`` is the bit of the step's filter, and ``earlier`` is the mask of preceding filters.
        """
        letters = "".join(self._letters)
        orders = lit("".join(map("".join, permutations(letters))))
        filter_order = explode(
            regexp_extract_all(orders, lit(f".{{{len(letters)}}}"), 0)
        )
        bits = transform(
            regexp_extract_all("filter_order", lit("."), 0),
            lambda letter: F.pow(2, instr(lit(letters), letter) - 1).cast("int"),
        )
        with_orders = df.withColumn("filter_order", filter_order).withColumn(
            "bits", bits
        )
        steps = with_orders.select("*", posexplode("bits").alias("steps_before", "own"))
        earlier_bits = aggregate(
            F.slice("bits", 1, "steps_before"), lit(0), lambda a, b: a + b
        )
        return steps.withColumns(
            {"step": col("steps_before") + 1, "earlier": earlier_bits}
        )


def audit_filters(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    folder: str | None = None,
    batches: int = 4,
) -> DataFrame:
    """Return the :class:`FilterAudit` report for the Parquet file or directory at ``path``.

    All files are streamed in at most ``batches`` micro-batches. Pass the ``folder`` of a previous
    call to process only the files added since. ``filters`` defaults to :func:`text_filters`.
    """
    table = spark.read.parquet(path)
    files_per_batch = max(1, math.ceil(len(table.inputFiles()) / batches))
    docs = read_table_as_stream(spark, path, table.schema, files_per_batch)
    audit = FilterAudit(
        spark, folder or new_scratch_path(spark, "audit"), filters or text_filters()
    )
    await_queries(audit.follow(docs, labels, expected_texts=table.count()))
    return audit.report()


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("part", "mask").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )


def _is_duplicate(digests: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each row, whether another row with the same digest has a smaller id."""
    codes, unique_digests = pd.factorize(digests)
    min_ids = np.full(len(unique_digests), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return ids > min_ids[codes]


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag and pre-aggregate duplicates within each batch so that no text becomes a hot key."""
    for batch in batches:
        is_duplicate = _is_duplicate(
            batch["digest"].to_numpy(False), batch["doc_id"].to_numpy()
        )
        table = pa.table(batch).drop_columns("mask")
        table = table.append_column(
            "mask", pa.array(batch["mask"].to_numpy() | is_duplicate)
        )
        aggregated = table.group_by(
            ["digest", "part", "mask"], use_threads=False
        ).aggregate([("doc_id", "min"), *((name, "sum") for name in _COUNTS)])
        renamed = aggregated.rename_columns(
            ["digest", "part", "mask", "doc_id", *_COUNTS]
        )
        yield from renamed.select(list(_CLAIM_FIELDS)).to_batches()


def _update_dedup_state(
    _key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the records with each text's smallest id in the state, and emit the counter deltas."""
    dtypes = {"binary": object, "string": object, "int": np.int32, "bigint": np.int64}
    stored = state.get if state.exists else [[]] * len(_CLAIM_FIELDS)
    canonical = {
        name: np.array(values, dtypes[data_type])
        for (name, data_type), values in zip(_CLAIM_FIELDS.items(), stored)
    }
    for batch in arrivals:
        rows = {
            name: np.append(column, batch[name].to_numpy())
            for name, column in canonical.items()
        }
        is_duplicate = _is_duplicate(rows["digest"], rows["doc_id"]) | (
            rows["mask"] % 2 == 1
        )
        is_new = np.arange(len(is_duplicate)) >= len(canonical["digest"])
        retracted, added = np.flatnonzero(is_duplicate & ~is_new), np.flatnonzero(
            is_duplicate | is_new
        )
        yield pd.DataFrame(
            {
                "part": np.append(rows["part"][retracted], rows["part"][added]),
                "mask": np.append(
                    rows["mask"][retracted], (rows["mask"] | is_duplicate)[added]
                ),
                **{
                    name: np.append(-rows[name][retracted], rows[name][added])
                    for name in _COUNTS
                },
            }
        )
        canonical = {name: column[~is_duplicate] for name, column in rows.items()}
    state.update(tuple(column.tolist() for column in canonical.values()))

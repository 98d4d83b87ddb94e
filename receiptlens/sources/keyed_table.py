"""A merge-on-read Parquet table that supports upserts without rewriting existing data.

::

    FOLDER/...                          optional initial data, as plain Parquet
    FOLDER/_updates/00000001-changes/   upserted rows, replacing those with the same key
    FOLDER/_updates/00000002-snapshot/  full snapshot, superseding everything before it
    FOLDER/_updates/_live/2             manifest of the live folders after the second update

Each update is written to a new folder and becomes visible only once a new manifest lists it.
Nothing is modified or deleted, so an interruption at any point leaves either the old table or the
new one. Only one writer per table is supported at a time. Tools that read ``FOLDER`` as plain
Parquet don't see the updates; point them at the folder returned by :meth:`KeyedTable.compact`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    regexp_extract,
    shiftright,
    unix_date,
)
from pyspark.sql.types import DateType, IntegralType, StructType

from receiptlens.joins import fits_broadcast
from receiptlens.sources import files
from receiptlens.sources.commits import CommitLog

# Maximum number of change folders to merge on read. Exceeding it triggers compaction.
MAX_CHANGE_FOLDERS = 16

# Updated keys are broadcast individually if they fit, otherwise as ranges of 2 ** bits keys.
_RANGE_BITS = (0, 6, 12, 18, 24, 40)


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that resolves each ``key`` to the rows with the highest ``version``.

    The first key column must be an integer or a date. A key may have multiple rows, which are
    replaced together. Version ties go to the later update. Upserts are therefore idempotent, and
    updates with different versions can be applied in any order.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not isinstance(
            key_type := self.schema[self.key[0]].dataType, IntegralType | DateType
        ):
            raise TypeError(
                f"a key must start with an integer or a date, not {key_type}"
            )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later updates don't affect the returned DataFrame.

        Only key ranges that contain updates are shuffled.
        """
        base_folder, *change_folders = self.live_folders()
        base = (
            self.spark.read.schema(self.schema)
            .parquet(base_folder)
            .select(*self.schema.names)
        )
        if not change_folders:
            return base
        changes = self._read_changes(change_folders)
        if not base.inputFiles():
            return self._newest(changes)
        unchanged, candidates = self._divide(base, changes)
        candidates = candidates.withColumn("update_number", lit(0)).unionByName(changes)
        return unchanged.unionByName(self._newest(candidates))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, at a write cost that depends only on ``df``.

        When there are too many change folders, the latest are compacted, starting from the oldest
        folder that is no larger than all later ones combined. This keeps write amplification low.
        """
        folders = self._add_update(df, "changes", after=self.live_folders())
        if len(folders) - 1 <= MAX_CHANGE_FOLDERS:
            return
        sizes = [files.data_size_in_bytes(self.spark, folder) for folder in folders]
        candidates = (i for i in range(len(folders)) if sizes[i] <= sum(sizes[i + 1 :]))
        if (merge_start := min(next(candidates, len(folders)), len(folders) - 2)) == 0:
            self.compact()
        else:
            merged = self._newest(self._read_changes(folders[merge_start:]))
            self._add_update(merged, "changes", after=folders[:merge_start])

    def compact(self) -> str:
        """Rewrite the table as a single plain Parquet snapshot, commit it and return its path."""
        return self._add_update(self.read(), "snapshot", after=[])[0]

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new path to write Parquet to. On success, it replaces the entire table."""
        snapshot_path = self._new_folder("snapshot")
        yield snapshot_path
        self._log.commit([snapshot_path])

    def live_folders(self) -> list[str]:
        """List the latest snapshot (or the table root), then the change folders, oldest first."""
        folders = self._log.live()
        return (
            folders
            if folders and folders[0].endswith("-snapshot")
            else [self.path, *folders]
        )

    def superseded(self) -> list[str]:
        """List unreferenced update folders, which can be cleaned up while no job is running."""
        live_folders = self.live_folders()
        all_folders = files.list_numbered_folders(self.spark, self._log.folder)
        return [folder for folder in all_folders if folder not in live_folders]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_updates")

    def _new_folder(self, kind: str) -> str:
        latest_folder = self.live_folders()[-1]
        numbers = count(
            1 if latest_folder == self.path else files.folder_number(latest_folder) + 1
        )
        candidates = (f"{self._log.folder}/{number:08d}-{kind}" for number in numbers)
        return next(path for path in candidates if not files.exists(self.spark, path))

    def _add_update(self, df: DataFrame, kind: str, after: list[str]) -> list[str]:
        """Write ``df`` to a new folder, then commit and return ``after`` plus that folder."""
        live_folders = [*after, self._new_folder(kind)]
        df.to(self.schema).write.parquet(live_folders[-1])
        self._log.commit(folder for folder in live_folders if folder != self.path)
        return live_folders

    def _read_changes(self, folders: list[str]) -> DataFrame:
        update_number = regexp_extract(
            "_metadata.file_path", r"/([0-9]+)-changes/[^/]+$", 1
        )
        changes = self.spark.read.schema(self.schema).parquet(*folders)
        return changes.withColumn("update_number", update_number.cast("int"))

    def _divide(self, base: DataFrame, changes: DataFrame) -> list[DataFrame]:
        """Split ``base`` into rows outside and inside the updated key ranges.

        Uses the narrowest ranges that can be broadcast, falling back to a min/max filter.
        """
        first_key, *other_keys = self.key
        is_date = isinstance(self.schema[first_key].dataType, DateType)
        numeric_key = (unix_date(first_key) if is_date else col(first_key)).cast(
            "bigint"
        )
        for bits in _RANGE_BITS:
            key_range, join_keys = shiftright(numeric_key, bits), [
                "key_range",
                *other_keys,
            ]
            ranges = (
                changes.withColumn("key_range", key_range).select(join_keys).distinct()
            )
            if fits_broadcast(ranges):
                binned, ranges = base.withColumn("key_range", key_range), broadcast(
                    ranges
                )
                subsets = (
                    binned.join(ranges, join_keys, how) for how in ("anti", "semi")
                )
                return [subset.select(base.columns) for subset in subsets]
        in_range = numeric_key.between(
            *changes.agg(F.min(numeric_key), F.max(numeric_key)).first()
        )
        return [base.where(~in_range.eqNullSafe(True)), base.where(in_range)]

    def _newest(self, df: DataFrame) -> DataFrame:
        sort_order = map(desc, [*self.version, "update_number"])
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(*sort_order))
        return (
            df.withColumn("age", rank).where(col("age") == 1).select(*self.schema.names)
        )

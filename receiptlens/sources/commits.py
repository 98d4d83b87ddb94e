"""Atomic replacement of a folder's contents using a commit log.

New data is written to a new location that is not yet visible to readers. It is committed by
creating a small manifest file that lists the live folders. Data is never renamed, modified or
deleted, so after an interruption at any point, even on an object store, readers see either all the
old rows or all the new ones, and jobs still reading the old version can finish. Only one writer
per folder is supported at a time.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from receiptlens.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A log of manifests ``FOLDER/_live/1``, ``2``, etc. The latest one lists the live folders."""

    spark: SparkSession
    folder: str

    def live(self) -> list[str]:
        """Return the live folder paths in manifest order; empty before the first commit."""
        latest = self._last_number()
        names = (
            files.read_text(self.spark, self._path(latest)).split("\n")
            if latest
            else []
        )
        return [f"{self.folder}/{name}" for name in names if name]

    def commit(self, live_paths: Iterable[str]) -> None:
        """Atomically set the live folders to ``live_paths``, which must all be under ``folder``."""
        manifest = "\n".join(
            path.removeprefix(f"{self.folder}/") for path in live_paths
        )
        files.write_text_atomically(
            self.spark, self._path(self._last_number() + 1), manifest
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/_live/{version}"

    def _last_number(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def get_current_splits(
    spark: SparkSession, folder: str, splits: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each split of ``folder`` to its current data path, limited to ``splits`` if given.

    A ``split=NAME`` folder written by an external tool is used until that split is replaced.
    """
    committed = {
        files.parse_split_name(path): path
        for path in _get_split_commit_log(spark, folder).live()
    }
    split_paths = files.list_split_folders(spark, folder) | committed
    return {
        split: path
        for split, path in split_paths.items()
        if splits is None or split in splits
    }


@contextmanager
def replacing_splits(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path to write ``split=NAME`` partitions to.

    On success, they atomically replace those splits of ``folder``. Other splits are unchanged.
    """
    commit_log = _get_split_commit_log(spark, folder)
    version_path = files.next_numbered_folder(spark, commit_log.folder, "splits")
    yield version_path
    committed = {files.parse_split_name(path): path for path in commit_log.live()}
    commit_log.commit(
        (committed | files.list_split_folders(spark, version_path)).values()
    )


def list_superseded_splits(spark: SparkSession, folder: str) -> list[str]:
    """List unreferenced split folders, which can be cleaned up while no job is running."""
    commit_log = _get_split_commit_log(spark, folder)
    live_paths = commit_log.live()
    versions = files.list_numbered_folders(spark, commit_log.folder)
    all_paths = (
        path for v in versions for path in files.list_split_folders(spark, v).values()
    )
    return [path for path in all_paths if path not in live_paths]


def _get_split_commit_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder.rstrip('/')}/_versions")

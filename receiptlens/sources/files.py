"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Write option that makes Spark create a _SUCCESS marker once a job's output is complete.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to ``folder`` with :data:`SUCCESS_MARKER_OPTIONS` completed."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_numbered_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders of ``folder`` named by :func:`next_numbered_folder`, oldest first."""
    names = list_child_names(spark, folder)
    return [
        f"{folder}/{name}" for name in names if re.fullmatch("[0-9]{8}-[a-z]+", name)
    ]


def folder_number(path: str) -> int:
    """Parse the sequence number from a path returned by :func:`list_numbered_folders`."""
    return int(path.rpartition("/")[2].partition("-")[0])


def next_numbered_folder(spark: SparkSession, folder: str, kind: str) -> str:
    """Return ``folder/NUMBER-kind``, numbered after all existing folders, even incomplete ones."""
    numbers = map(folder_number, list_numbered_folders(spark, folder))
    return f"{folder}/{max(numbers, default=0) + 1:08d}-{kind}"


def parse_split_name(path: str) -> str:
    """Extract the split name from a ``split=NAME`` partition path."""
    return unquote(path.rpartition("/")[2].removeprefix("split="))


def list_split_folders(
    spark: SparkSession, folder: str, splits: Sequence[str] | None = None
) -> dict[str, str]:
    """Map split names to ``split=NAME`` paths under ``folder``, limited to ``splits`` if given."""
    split_paths = {
        parse_split_name(name): f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if name.startswith("split=")
    }
    return {
        split: path
        for split, path in split_paths.items()
        if splits is None or split in splits
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def data_size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the size of ``folder``, excluding children Spark ignores (``_`` or ``.`` prefix)."""
    names = (
        name
        for name in list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    )
    return sum(size_in_bytes(spark, f"{folder}/{name}") for name in names)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as resolved by the session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()

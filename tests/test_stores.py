"""Tests for store writes, upserts and refreshes. Failed and malformed writes are synthetic."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from receiptlens.joins import BROADCAST_LIMIT_SETTING
from receiptlens.operators.tokens import label_tokens
from receiptlens.plans import labeling
from receiptlens.scratch import create_small_dataframe
from receiptlens.session import session_settings
from receiptlens.sources import keyed_table, stores
from receiptlens.sources.keyed_table import KeyedTable
from tests.helpers import (
    body,
    read_visible_files,
    get_executed_plan,
    table,
    word,
    write,
)

SCHEMA = "key int, version int, value string"


@pytest.fixture
def keyed(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [(1, None, "a"), (1, None, "b"), (2, 5, "c"), (3, None, "d")]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(path)
    return KeyedTable(spark, path, StructType.fromDDL(SCHEMA), ["key"], ["version"])


def upsert(target_table, *rows):
    target_table.upsert(create_small_dataframe(target_table.spark, rows, SCHEMA))


def values(df):
    return "".join(sorted(row["value"] for row in df.collect()))


def check_latest_version_wins(target_table):
    upsert(target_table, (1, 1, "e"), (2, 4, "older"), (4, 7, "f"), (4, 7, "g"))
    upsert(target_table, (4, 7, "f"), (4, 7, "g"))
    upsert(target_table, (4, 6, "older"))
    assert values(target_table.read()) == "cdefg"


def test_upsert_replaces_all_rows_of_key_with_latest_version(keyed):
    check_latest_version_wins(keyed)


def test_upsert_keeps_latest_version_without_broadcast_joins(keyed, no_broadcasts):
    check_latest_version_wins(keyed)


def test_uncommitted_update_leaves_table_unchanged(spark, keyed):
    updates_df = create_small_dataframe(spark, [(1, 1, "x")], SCHEMA).repartition(1)
    with pytest.raises(Exception, match="stopped"):
        keyed.upsert(
            updates_df.withColumn("value", raise_error("stopped").cast("string"))
        )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    updates_df.write.options(**no_success_marker).parquet(
        f"{keyed.path}/_updates/00000002-snapshot"
    )
    assert values(keyed.read()) == "abcd"
    upsert(keyed, (1, 1, "e"))
    assert values(keyed.read()) == "cde"


def test_table_auto_compacts_when_changes_exceed_base_size(spark, keyed, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 1)
    original_df = keyed.read()
    for version in (6, 7):
        upsert(keyed, *((key, version, "z") for key in range(2, 12)))
    assert [Path(folder).name for folder in keyed.superseded()] == [
        "00000001-changes",
        "00000002-changes",
    ]
    upsert(keyed, (2, 1, "older"))
    assert (
        values(spark.read.parquet(keyed.compact()))
        == values(keyed.read())
        == "ab" + "z" * 10
    )
    assert values(original_df) == "abcd"


def test_rejects_key_that_is_not_integer_or_date(spark):
    with pytest.raises(TypeError, match="integer or a date"):
        KeyedTable(spark, "unused", StructType.fromDDL(SCHEMA), ["value"])


@pytest.fixture
def large(spark, tmp_path):
    path = str(tmp_path / "large")
    columns = "int(id) AS key", "0 AS version", "md5(string(id)) AS value"
    spark.range(50_000).selectExpr(*columns).write.parquet(path)
    return KeyedTable(spark, path, StructType.fromDDL(SCHEMA), ["key"], ["version"])


def test_small_upserts_keep_folder_count_bounded_without_rewriting_base(large):
    for version in range(1, 101):
        upsert(large, (version % 30, version, "new"))
        assert len(large.live_folders()) <= 1 + keyed_table.MAX_CHANGE_FOLDERS
    assert large.live_folders()[0] == large.path and large.read().count() == 50_000
    updated_rows = large.read().where("value = 'new'").collect()
    assert sorted(row.version for row in updated_rows) == list(range(71, 101))


def test_unchanged_key_ranges_skip_shuffle_when_changes_exceed_broadcast_limit(
    spark, large
):
    upsert(large, *((key, 1, "new") for key in [*range(640), *range(32_000, 32_640)]))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        merged_df = large.read()
        _, overlapping_df = large._divide(
            *map(spark.read.parquet, large.live_folders())
        )
    unchanged_subplan = get_executed_plan(merged_df).partition("FileScan")[0]
    assert "LeftAnti" in unchanged_subplan and "Exchange" not in unchanged_subplan
    assert overlapping_df.count() == merged_df.where("value = 'new'").count() == 1280
    assert merged_df.count() == 50_000


def test_labeled_words_overwrite_commits_only_after_complete_verified_write(
    spark, tmp_path, monkeypatch
):
    words_df = table(spark, "labeled_words", [word(0, 0, "a"), word(0, 1, "b")])
    path = f"{tmp_path}/w"
    assert [stores.write_labeled_parquet(words_df, path).count() for _ in range(2)] == [
        2,
        2,
    ]
    original_files = read_visible_files(path)
    live_folders = stores.open_labeled_store(spark, path).live_folders()
    with pytest.raises(Exception, match="stopped"):
        failing_df = words_df.repartition(1).withColumn(
            "text", raise_error("stopped").cast("string")
        )
        stores.write_labeled_parquet(failing_df, path)
    monkeypatch.setattr(stores, "scan_labeled_parquet", lambda *_: words_df.limit(1))
    with pytest.raises(RuntimeError, match="wrote 2 .* read back 1"):
        stores.write_labeled_parquet(words_df, path)
    assert stores.open_labeled_store(spark, path).live_folders() == live_folders
    assert original_files.items() <= read_visible_files(path).items()


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        stores.write_labeled_parquet(table(spark, "labeled_words", []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_labeling_quarantines_malformed_receipt_files(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "receiptlens")
    file_contents = {
        "train/0007.json": body("5", "TOTAL", " ", "5"),
        "train/0008.json": '{"idx": 8, "ocr": [',
        "test/0007.json": body("6", "6"),
    }
    for name, text in file_contents.items():
        (tmp_path / "ocr" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "ocr" / name).write_text(text)
    paths = [str(tmp_path / name) for name in ("ocr", "labeled", "quarantine")]
    for _ in range(2):
        words_df = labeling.build_labeled_words(spark, *paths, splits=["train"])
    labels = words_df.select("idx", "pos", "label").collect()
    assert sorted(labels) == [(7, 0, "OTHER"), (7, 2, "TOTAL")]
    quarantined_df = stores.scan_quarantine(spark, paths[2]).select(
        "split", "idx", "body"
    )
    assert quarantined_df.collect() == [("train", 8, file_contents["train/0008.json"])]
    assert "'TOTAL': 1" in caplog.text


def test_labeling_fails_before_writing_when_input_dir_is_missing(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("typo", "labeled", "quarantine")]
    with pytest.raises(FileNotFoundError, match="typo"):
        labeling.build_labeled_words(spark, *paths)
    assert not list(tmp_path.iterdir())

"""Test streaming jobs with late data, duplicates and restarts. Malformed inputs are synthetic."""

import itertools
import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from receiptlens.operators.scoring import build_linear_tagger
from receiptlens.plans.extraction import tag_images
from receiptlens.queries import streams
from receiptlens.queries.pictures import load_images_and_engine
from receiptlens.queries.scoring import load_default_tagger
from receiptlens.schemas import TABLE_SCHEMAS
from receiptlens.session import session_settings
from receiptlens.sources import keyed_table
from receiptlens.sources.stores import scan_labeled_parquet, scan_quarantine
from receiptlens.streaming import ocr_delay
from receiptlens.streaming.daily_capture import (
    start_daily_capture_streams,
    scan_daily_capture,
)
from receiptlens.streaming.inbox import read_inbox
from receiptlens.streaming.labeling import labeling_stream
from receiptlens.streaming.ocr_delay import delay_stream, read_ocr_delays
from receiptlens.streaming.picture_totals import read_image_totals, run_image_pipeline
from receiptlens.streaming.predictions import prediction_stream, read_predictions
from receiptlens.streaming.running import await_queries
from tests.brute_force import pictures_of
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    body,
    make_image_record,
    make_ocr_record,
    simulate_crash_before_commit,
    table,
    write,
)

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def early_compaction(monkeypatch):
    """Trigger table compaction every 2 batches instead of the default 16."""
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 1)


class Inbox:
    """A streaming source directory where tests write input rows for one table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.path = folder / name
        self.name = name
        self.path.mkdir()
        self._numbers = itertools.count()

    def deliver(self, *rows):
        file_path = self.path / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self.name, list(rows)), file_path)

    def stream(self, **options):
        return read_inbox(
            self.spark, str(self.path), TABLE_SCHEMAS[self.name], **options
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_streaming_ocr_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            *key,
            row["ocr"] is not None,
            row["ocr"] and [detection["text"] for detection in row["ocr"]],
            row["ocr"] and [detection["conf"] for detection in row["ocr"]],
            row["ground_truth"],
        )
        for key, row in pictures_of(data_dir).items()
    ]
    assert_same_rows(streams.stream_ocr_images(spark, data_dir).collect(), expected)


def test_labeling_stream_upserts_only_newer_valid_writes(
    spark, tmp_path, early_compaction
):
    inbox = Inbox(spark, tmp_path, "ocr_files")
    checkpoint = tmp_path / "checkpoint"
    labeled_path = str(tmp_path / "labeled")
    quarantine_path = str(tmp_path / "quarantine")

    def process_writes(*writes):
        inbox.deliver(*writes)
        await_queries(
            labeling_stream(
                inbox.stream(), labeled_path, quarantine_path, str(checkpoint)
            )
        )
        return sorted(
            scan_labeled_parquet(spark, labeled_path)
            .select("idx", "text", "label")
            .collect()
        )

    valid_write = write(1, 0, 10, body("5", "SUM", "5"))
    malformed_write = write(2, 0, 99, "{")
    expected = [(0, "5", "TOTAL"), (0, "SUM", "OTHER"), (1, "6", "OTHER")]
    assert (
        process_writes(valid_write, malformed_write, write(3, 1, 10, body(None, "6")))
        == expected
    )
    simulate_crash_before_commit(checkpoint)
    assert (
        process_writes(
            valid_write, malformed_write, write(4, 0, -SECONDS_PER_YEAR, body("7", "7"))
        )
        == expected
    )
    assert process_writes(
        write(5, 0, 10, body("8", "8")), write(6, 1, 11, body("6"))
    ) == [(0, "8", "TOTAL")]
    assert process_writes(write(7, 1, 10, body("6", "late"))) == [(0, "8", "TOTAL")]
    assert scan_quarantine(spark, quarantine_path).select(
        "write_id", "body"
    ).collect() == [(2, "{")]


def test_late_record_is_counted_once_on_its_utc_event_date(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "ocr_records")
    checkpoint = tmp_path / "checkpoint"
    daily_path = str(tmp_path / "days")
    undated_path = str(tmp_path / "undated")

    def run_streams():
        with session_settings(
            spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}
        ):
            await_queries(
                *start_daily_capture_streams(
                    inbox.stream(), daily_path, undated_path, str(checkpoint)
                )
            )

    inbox.deliver(
        make_ocr_record(0, "5", "5", scanned_at=at(0)),
        make_ocr_record(1, "5", "6", "7", scanned_at=at(SECONDS_PER_YEAR)),
        make_ocr_record(2, "5", "5"),
    )
    run_streams()
    simulate_crash_before_commit(checkpoint)
    inbox.deliver(make_ocr_record(3, None, "5", scanned_at=at(60)))
    run_streams()
    assert sorted(scan_daily_capture(spark, daily_path).collect()) == [
        (date(2025, 3, 1), 2, 2, 0, 1, 1),
        (date(2026, 3, 1), 1, 2, 0, 1, 0),
    ]
    assert [row.idx for row in spark.read.parquet(undated_path).collect()] == [2]


def test_daily_aggregates_survive_compaction_and_restart(
    spark, tmp_path, early_compaction
):
    inbox = Inbox(spark, tmp_path, "ocr_records")
    checkpoint = tmp_path / "checkpoint"
    paths = str(tmp_path / "days"), str(tmp_path / "undated"), str(checkpoint)
    for receipt_ids in (range(3), range(3, 6)):
        for idx in receipt_ids:
            inbox.deliver(
                make_ocr_record(idx, "5", "5", scanned_at=at(idx % 3 * 86_400))
            )
        await_queries(
            *start_daily_capture_streams(inbox.stream(max_batch_bytes=1), *paths)
        )
        simulate_crash_before_commit(checkpoint)
        daily_count = receipt_ids.stop // 3
        assert sorted(scan_daily_capture(spark, paths[0]).collect()) == [
            (date(2025, 3, day), daily_count, daily_count, 0, daily_count, daily_count)
            for day in (1, 2, 3)
        ]
    assert len(list(tmp_path.glob("days/_updates/*-snapshot"))) >= 2


def test_replayed_batch_does_not_duplicate_predictions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "ocr_records")
    checkpoint = tmp_path / "checkpoint"
    weights_df = table(
        spark, "tagger_weights", [{"feature": "prev=SUM", "weight": 2.0}]
    )
    stream_args = (
        table(spark, "page_sizes", []),
        build_linear_tagger(weights_df),
        str(tmp_path / "totals"),
    )

    inbox.deliver(
        make_ocr_record(0, None, "SUM", " ", "9.000,00", "SUM", "8"),
        make_ocr_record(1, None),
    )
    await_queries(prediction_stream(inbox.stream(), *stream_args, str(checkpoint)))
    simulate_crash_before_commit(checkpoint)
    inbox.deliver(make_ocr_record(2, None, "7"))
    await_queries(prediction_stream(inbox.stream(), *stream_args, str(checkpoint)))
    assert sorted(read_predictions(spark, stream_args[2]).drop("split").collect()) == [
        (0, "found", "9.000,00", 2.0, "9000"),
        (1, "no_text", None, None, None),
        (2, "none_found", None, None, None),
    ]


def test_delays_use_event_time_not_arrival_order(spark, tmp_path, early_compaction):
    image_inbox = Inbox(spark, tmp_path, "receipt_images")
    ocr_inbox = Inbox(spark, tmp_path, "ocr_files")
    delays_path = str(tmp_path / "delays")
    checkpoint = tmp_path / "checkpoint"
    valid_body = body("1")

    def run_and_get_delays():
        input_streams = image_inbox.stream(), ocr_inbox.stream()
        await_queries(
            delay_stream(
                *input_streams,
                delays_path,
                str(checkpoint),
                deadline=timedelta(minutes=10),
            )
        )
        rows = sorted(read_ocr_delays(spark, delays_path).collect())
        assert all(row.overdue == (row.first_written_at is None) for row in rows)
        return [row.delay_seconds for row in rows]

    image_inbox.deliver(
        make_image_record(0, b""),
        make_image_record(1, b"", seconds=0.5),
        make_image_record(2, b"", seconds=SECONDS_PER_YEAR),
    )
    ocr_inbox.deliver(
        write(1, 0, 600, valid_body), write(2, 1, 5, "{"), write(3, 3, 7, valid_body)
    )
    assert run_and_get_delays() == [600, None, None]
    simulate_crash_before_commit(checkpoint)
    ocr_inbox.deliver(write(4, 0, -300, valid_body))
    assert run_and_get_delays() == [600, None, None]
    ocr_inbox.deliver(
        write(5, 0, 0, valid_body),
        write(6, 1, 60, valid_body),
        write(7, 2, SECONDS_PER_YEAR + 601, valid_body),
    )
    assert run_and_get_delays() == [0, 59, None]
    image_inbox.deliver(make_image_record(3, b""))
    ocr_inbox.deliver(write(8, 1, 500, valid_body))
    assert run_and_get_delays() == [0, 59, None, 7]


def test_late_record_adds_only_its_event_date_to_batch_scan(
    spark, tmp_path, monkeypatch
):
    image_inbox = Inbox(spark, tmp_path, "receipt_images")
    ocr_inbox = Inbox(spark, tmp_path, "ocr_files")
    days_read = []
    original_read_days = ocr_delay._read_days

    def spy_read_days(session, log, days):
        days_read.extend(days)
        return original_read_days(session, log, days)

    monkeypatch.setattr(ocr_delay, "_read_days", spy_read_days)
    image_inbox.deliver(
        make_image_record(0, b""), make_image_record(1, b"", seconds=-10 * 86_400)
    )
    paths = str(tmp_path / "delays"), str(tmp_path / "checkpoint")
    await_queries(delay_stream(image_inbox.stream(), ocr_inbox.stream(), *paths))
    assert [day - min(days_read) for day in sorted(days_read)] == [0, 10]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_streaming_image_totals_match_batch_job(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    images_df, engine = load_images_and_engine(spark, data_dir)
    non_empty_df = images_df.where("length(content) > 0")
    tagger = load_default_tagger(spark, data_dir)
    streamed_df = streams.stream_picture_totals(spark, data_dir)
    expected_df = tag_images(non_empty_df, engine, tagger).select(*streamed_df.columns)
    assert_same_rows(streamed_df.collect(), expected_df.collect())


def make_after_sum_tagger(spark):
    return build_linear_tagger(
        table(spark, "tagger_weights", [{"feature": "prev=SUM", "weight": 2.0}])
    )

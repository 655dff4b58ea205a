"""Test each streaming job on two batches of synthetic input, failing once during the second."""

import statistics
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from scorewright import Roles
from scorewright.sources.storage import Journal
from scorewright.sources.tables import create_small_dataframe
from scorewright.streaming.ingest import UploadIngester
from scorewright.streaming.labelling import TargetAttacher
from scorewright.streaming.monitors import ConfusionMonitor, MissingValueMonitor
from scorewright.streaming.runner import read_parquet_stream
from scorewright.streaming.scoring import FeedScorer, ScoreBandMonitor
from tests.rows import make_toy_bundle, values

ROLES = Roles("y", "id")

# SUNDAY falls in the DST gap, so it is not a valid local time in the session time zone.
SUNDAY = datetime(2024, 3, 10, 2, 30)
MONDAY = datetime(2024, 3, 11)


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, path, schema, initial_rows):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.deliver(*initial_rows)
        self.stream = read_parquet_stream(spark, path, schema)

    def deliver(self, *rows):
        create_small_dataframe(self.spark, rows, self.schema).write.mode(
            "append"
        ).parquet(self.path)


@pytest.fixture(params=["before its upsert", "after its upsert"])
def stop_and_resume(request, monkeypatch):
    """Return a runner that injects one micro-batch failure, then reruns the job to completion."""
    original_append = Journal.append

    def failing_append(journal, record):
        if request.param == "after its upsert":
            original_append(journal, record)
        raise OSError("made-up outage")

    def run_with_restart(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Journal, "append", failing_append)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_late_and_duplicate_rows_are_scored_exactly_once(
    spark, folder, stop_and_resume
):
    schema = "id int, at timestamp_ntz, calls int"
    source = ParquetStreamSource(
        spark, f"{folder}/in", schema, [(1, SUNDAY, 0), (1, SUNDAY, 0), (2, MONDAY, 9)]
    )
    job = ScoreBandMonitor(
        spark, f"{folder}/out", make_toy_bundle(), "id", "at", max_parts=1
    )
    job.start(source.stream).awaitTermination()
    late_event_time = datetime(2019, 1, 1)
    source.deliver((1, SUNDAY, 0), (3, SUNDAY, None), (4, late_event_time, 9))
    stop_and_resume(lambda: job.start(source.stream))
    assert values(job.read(), "id", "score") == [(1, 0.25), (2, 1), (3, 0.25), (4, 1)]
    assert values(job.bands()) == [
        (late_event_time.date(), 9, 1, 1),
        (SUNDAY.date(), 2, 2, 0.25),
        (MONDAY.date(), 9, 1, 1),
    ]


def test_deduplication_scans_only_keys_near_batch_event_times(spark, folder):
    def count_new_input_records():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
        new_stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - seen_stage_ids
        seen_stage_ids.update(new_stage_ids)
        # In long sessions the status store evicts skipped stages first; they read no records.
        retained_stage_ids = filter(tracker.getStageInfo, new_stage_ids)
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in retained_stage_ids
        )

    def make_batch(batch_index):
        return [
            (100 * batch_index + key, MONDAY + timedelta(minutes=5 * batch_index), 0)
            for key in range(100)
        ]

    source = ParquetStreamSource(
        spark, f"{folder}/in", "id int, at timestamp_ntz, calls int", make_batch(0)
    )
    job = FeedScorer(
        spark,
        f"{folder}/out",
        make_toy_bundle(),
        "id",
        "at",
        interval="10 milliseconds",
    )
    query = job.start(source.stream)
    seen_stage_ids = set()
    input_counts = []
    try:
        for batch_index in range(1, 22):
            query.processAllAvailable()
            input_counts.append(count_new_input_records())
            late_row = (-batch_index, MONDAY - timedelta(hours=batch_index), 0)
            source.deliver(
                *make_batch(batch_index), late_row, make_batch(batch_index - 1)[0]
            )
        query.processAllAvailable()
    finally:
        query.stop()
    source.deliver(*make_batch(3), late_row)
    replace(job, interval=None).start(source.stream).awaitTermination()
    assert [key for (key,) in values(job.read(), "id")] == list(range(-21, 2200))
    assert (
        100
        <= statistics.median(input_counts[-8:])
        <= 1.5 * statistics.median(input_counts[1:9]) + 200
    )


def test_job_with_trigger_interval_keeps_running(spark, folder):
    source = ParquetStreamSource(
        spark, f"{folder}/in", "id int, at timestamp_ntz, calls int", [(1, None, 0)]
    )
    job = FeedScorer(
        spark,
        f"{folder}/out",
        make_toy_bundle(),
        "id",
        "at",
        interval="100 milliseconds",
    )
    query = job.start(source.stream)
    try:
        query.processAllAvailable()
        source.deliver((1, None, 0), (2, MONDAY, 9))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "id", "prediction") == [(1, 0), (2, 1)]


def test_confusion_counts_accumulate_across_batches(spark, folder, stop_and_resume):
    schema = "model string, actual int, prediction double"
    source = ParquetStreamSource(
        spark, f"{folder}/in", schema, [("a", 1, 1.0), ("b", 0, 1.0), ("c", 1, None)]
    )
    job = ConfusionMonitor(spark, f"{folder}/out", ["model"], max_parts=1)
    job.start(source.stream).awaitTermination()
    source.deliver(("a", 1, 1.0), ("a", 1, 0.0), ("a", 0, 0.0), ("a", None, 0.0))
    stop_and_resume(lambda: job.start(source.stream))
    assert values(job.table.read()) == [("a", 2, 0, 1, 1, 0.75), ("b", 0, 1, 0, 0, 0.0)]


def test_late_rows_update_their_event_time_week(spark, folder, stop_and_resume):
    schema = "id int, at timestamp_ntz, x double"
    source = ParquetStreamSource(
        spark, f"{folder}/in", schema, [(1, SUNDAY, None), (2, MONDAY, float("nan"))]
    )
    job = MissingValueMonitor(spark, f"{folder}/out", ROLES, "at")
    job.start(source.stream).awaitTermination()
    source.deliver((3, SUNDAY, 1.0))
    stop_and_resume(lambda: job.start(source.stream))
    assert values(job.table.read()) == [
        (date(2024, 3, 4), "x", 2, 1, 0.5, False),
        (MONDAY.date(), "x", 1, 1, 1.0, True),
    ]


def test_label_join_handles_early_late_and_unmatched_labels(
    spark, folder, stop_and_resume
):
    feature_source = ParquetStreamSource(
        spark, f"{folder}/rows", "id int, x string", [(1, "a"), (2, "b"), (3, None)]
    )
    initial_labels = [(1, MONDAY, 0), (2, SUNDAY, 0), (4, SUNDAY, 1), (5, SUNDAY, 1)]
    label_source = ParquetStreamSource(
        spark, f"{folder}/reports", "id int, at timestamp_ntz, y int", initial_labels
    )
    job = TargetAttacher(spark, f"{folder}/out", ROLES, "at", max_parts=1)
    job.start(feature_source.stream, label_source.stream).awaitTermination()
    feature_source.deliver((1, "a"), (4, "d"))
    label_source.deliver(
        (1, SUNDAY, 1), (2, SUNDAY, 1), (3, MONDAY, 9), (4, MONDAY, None)
    )
    stop_and_resume(lambda: job.start(feature_source.stream, label_source.stream))
    assert values(job.read()) == [
        (1, "a", 0, MONDAY),
        (2, "b", 1, SUNDAY),
        (3, None, None, None),
        (4, "d", 1, SUNDAY),
    ]


def test_each_upload_is_ingested_exactly_once(spark, tmp_path, stop_and_resume):
    upload_dirs = {name: tmp_path / name for name in ("dev", "oot1")}
    for path in upload_dirs.values():
        path.mkdir()
    schema = StructType.fromDDL("day date, y int")
    job = UploadIngester(spark, str(tmp_path / "out"), schema, "y", "day")

    def start_query():
        source_paths = {name: str(path) for name, path in upload_dirs.items()}
        return job.start(source_paths)

    (upload_dirs["dev"] / "a.csv").write_text("Day,Y\n2024-03-11,1\n \n2024-02-30,9\n")
    start_query().awaitTermination()
    (upload_dirs["dev"] / "b.csv").write_text("Day,Y\n2024-03-11\n")
    (upload_dirs["dev"] / "b [2].csv").write_text("Y,Day\n0,2024-03-11\n")
    (upload_dirs["oot1"] / "c.csv").write_text("y,DAY\n1,2024-03-11,extra\n")
    stop_and_resume(start_query)
    assert job.read().count() == 5
    assert values(job.table.read()) == [
        ("dev", None, 1, 0, 0),
        ("dev", MONDAY.date(), 3, 2, 1),
        ("oot1", MONDAY.date(), 1, 1, 1),
    ]

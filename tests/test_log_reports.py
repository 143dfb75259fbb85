"""Log analytics jobs against their reference SQL, plus a worked log."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest
from oracle import diff

from feedlens.operators import keyword_logs as K
from feedlens.operators import logs as L
from feedlens.plans import log_reports as R

WITH_SQL = [
    "log_timestamps", "log_context", "log_file_refs", "log_labels", "log_relevant_events",
    "log_file_events", "log_job_events", "log_write_events", "count_in_intervals", "log_summary",
    "thread_usage", "classify_file_events", "classify_job_events", "classify_write_events",
    "classify_archive_events", "classify_completion_events", "classify_processing_events",
    "classify_transform_events", "classify_write_paths", "classify_runtime_events",
    "classify_move_paths", "classify_size_events", "classify_categories",
    "file_latest_milestones", "file_lifecycle", "file_load_trace",
]


# A small log written for this test (invented lines, default year 2024).
WORKED = [
    "2024-01-15T02:00:00.000 [T-1] processing file name: a.dat",
    "2024-01-15T02:00:06.000 [T-1] Initializing DataFrame for /in/a.dat",
    "2024-01-15T02:00:30.000 [T-9] DAGScheduler: Got job 4",
    "01-15T02:01:30.000 [T-1] filter processing completed for a.dat",
    "2024-01-15T02:02:00.000 [T-1] write parquet /out/a.dat",
    '2024-01-15T02:02:30.000 [T-2] kafka message {"file_name":"a.dat","status":"SUCCESS"}',
    "2024-01-15T02:03:00.000 [T-1] moving file from /in/a.dat to /old/a.dat",
    "2024-01-15T02:04:00.000 [T-3] processing file name: b.dat",
    'ERROR file_name="b.dat"',
    "heartbeat",
]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [("log1", i + 1, line) for i, line in enumerate(WORKED)]
    return spark.createDataFrame(rows, "log_id string, line_no bigint, line string")


def test_worked_timeline(worked):
    t = {r.file_name: r for r in L.file_timeline(worked, default_year=2024).collect()}
    a, b = t["a.dat"], t["b.dat"]
    assert a.status_inferred == "SUCCESS_AUDIT_SEEN"
    assert b.status_inferred == "FAILED_OR_ERROR_SEEN"
    assert a.processing_start_time == dt.datetime(2024, 1, 15, 2, 0)
    assert a.completion_time == dt.datetime(2024, 1, 15, 2, 3)
    assert b.processing_start_time == dt.datetime(2024, 1, 15, 2, 4)
    assert b.completion_time is None
    assert a.total_duration_minutes_start_to_completion == 3.0
    assert a.duration_minutes_start_to_filter_done == 1.5
    assert a.duration_minutes_filter_done_to_kafka_success == 1.0
    assert b.total_duration_minutes_start_to_completion is None
    assert a.spark_events_between_start_completion == 1
    assert b.spark_events_between_start_completion == 0
    assert a.thread_names == "T-1,T-2" and b.thread_names == "T-3"
    assert (a.file_event_count, a.completion_event_count) == (7, 5)
    assert (b.file_event_count, b.completion_event_count) == (2, 0)
    assert a.parquet_write_event_count == 0 and b.parquet_write_event_count == 0
    assert (a.first_line_no, a.last_line_no) == (1, 7)
    assert (b.first_line_no, b.last_line_no) == (8, 9)


def test_worked_summary(worked):
    got = {r.metric: r.value for r in L.log_summary(worked, default_year=2024).collect()}
    assert got == {"input_log_file": "log1", "total_log_lines_read": "10",
                   "distinct_files_seen": "2", "distinct_threads_seen": "4",
                   "spark_event_lines": "1", "parquet_write_event_lines": "1",
                   "relevant_event_lines": "9"}


def test_worked_thread_usage(worked):
    got = {(r.thread, r.processing_log_count) for r in L.thread_usage(worked).collect()}
    assert got == {("[T-1]", 1), ("[T-3]", 1)}


def test_worked_lifecycle_substring(worked):
    got = {r.file_name: r for r in K.file_lifecycle(worked).collect()}
    assert got["a.dat"].parquet_event_count == 1
    assert got["a.dat"].filter_completed is None


def test_contains_pairs_matches_brute_force(spark):
    # Invented names, some contained in others, and short names.
    texts = spark.createDataFrame(
        [("g", 1, "load data.dat now"), ("g", 2, "a.dat and b"), ("g", 3, "xyz"),
         ("h", 1, "a.dat"), ("g", 4, "ab"), ("g", 5, "")],
        "log_id string, line_no int, line string")
    names = spark.createDataFrame([("g", "a.dat"), ("g", "data.dat"), ("g", "b"), ("g", "ab"),
                                   ("g", "zz"), ("h", "data.dat"), ("g", "dat now")],
                                  "log_id string, file_name string")
    got = {(r.log_id, r.line_no, r.file_name)
           for r in K.contains_pairs(texts, names, "log_id", ["line_no"], "line", "file_name").collect()}
    want = {(t.log_id, t.line_no, n.file_name) for t in texts.collect() for n in names.collect()
            if t.log_id == n.log_id and n.file_name in t.line}
    assert got == want


def test_interval_count_matches_brute_force(spark):
    intervals = spark.createDataFrame(
        [("x", "f1", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 3, 0)),
         ("x", "f2", dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 1, 30)),
         ("x", "f3", dt.datetime(2024, 1, 1, 5, 0), dt.datetime(2024, 1, 1, 4, 0)),
         ("x", "f4", None, dt.datetime(2024, 1, 1, 4, 0)),
         ("y", "f1", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 2, 0, 0))],
        "log_id string, file_name string, start timestamp_ntz, end timestamp_ntz")
    pts = [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 30),
           dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 2, 59),
           dt.datetime(2024, 1, 1, 3, 0), dt.datetime(2024, 1, 1, 3, 1), None]
    points = spark.createDataFrame([("x", p) for p in pts], "log_id string, t timestamp_ntz")
    got = {(r.log_id, r.file_name): r.n for r in
           L.count_points_in_intervals(intervals, points, ["log_id"], ["file_name"]).collect()}
    assert got == {("x", "f1"): 5, ("x", "f2"): 2, ("x", "f3"): 0, ("x", "f4"): 0, ("y", "f1"): 0}


def _report_lines(path: str) -> list[str]:
    return Path(path).read_text().removesuffix("\n").split("\n")


def test_timeline_reports_equal_standalone_jobs(spark, odd):
    """Each written report holds a header and exactly the rows of the standalone job."""
    from feedlens.sinks.reports import psv_lines
    manifest = {r.report: (r.path, r.data_rows) for r in R.log_timeline_reports(spark, odd).collect()}
    standalone = {
        "relevant_events": R.log_relevant_events(spark, odd),
        "file_events": R.log_file_events(spark, odd),
        "job_events": R.log_job_events(spark, odd),
        "write_events": R.log_write_events(spark, odd),
        "file_timeline": R.file_timeline(spark, odd),
        "log_summary": R.log_summary(spark, odd),
    }
    assert set(manifest) == set(standalone)
    for name, df in standalone.items():
        path, n = manifest[name]
        lines = _report_lines(path.replace("file:", "", 1))
        assert lines[0] == "|".join(df.columns), name
        want = sorted(r.line for r in psv_lines(df).collect())
        assert sorted(lines[1:]) == want and n == len(want), name


def test_psv_header_first_with_many_writer_tasks(spark, tmp_path):
    from feedlens.sinks.reports import write_psv
    df = spark.range(0, 500, 1, 7).selectExpr("id", "concat('v|', id) as v")
    for style in ("replace", "csv"):
        assert write_psv(df, str(tmp_path / style), style=style) == 500
        lines = _report_lines(str(tmp_path / style))
        assert lines[0] == "id|v" and len(lines) == 501
        assert sum(1 for x in lines if x == "id|v") == 1
    assert write_psv(df.limit(0), str(tmp_path / "empty")) == 0
    assert _report_lines(str(tmp_path / "empty")) == ["id|v"]


def test_keyword_reports_hold_the_rows_of_their_jobs(spark, sf0001):
    manifest = {r.report: (r.path, r.data_rows) for r in R.keyword_log_reports(spark, sf0001).collect()}
    assert len(manifest) == len(K.PRESETS) + 4
    for name in ("classify_file_events", "classify_audit_events", "thread_usage", "file_lifecycle"):
        path, n = manifest[name]
        assert n == getattr(R, name)(spark, sf0001).count()
        assert _report_lines(path.replace("file:", "", 1))[0] == "|".join(getattr(R, name)(spark, sf0001).columns)


def test_audit_lines(spark):
    lines = ['01-05T10:00:00 [T-1] kafka message {"recon_id":"12","file_name":"a.dat","record_count":"7"} SUCCESS',
             "01-05T10:00:01 [T-2] audit insert failed recon_id=34 record_count: 5", "nothing here"]
    rows = spark.createDataFrame([("l", i, t) for i, t in enumerate(lines)], "log_id string, line_no long, line string")
    got = {r.line_no: (r.event_type, r.recon_id_num, r.file_name, r.status, r.record_count_num)
           for r in K.classify_audit_events(rows).collect()}
    assert got == {0: ("KAFKA_MESSAGE", 12, "a.dat", "SUCCESS", 7), 1: ("AUDIT", 34, None, "FAILED_OR_ERROR", 5)}


@pytest.mark.parametrize("texts_a_block, names_a_set", [(100_000, 50_000), (7, 3)])
def test_names_over_many_blocks_match_brute_force(spark, monkeypatch, texts_a_block, names_a_set):
    """Long parts and parts with many names are split; nulls, repeated rows and parts without names are among them."""
    from feedlens.operators import containment
    monkeypatch.setattr(containment, "BLOCK_TEXTS", texts_a_block)
    monkeypatch.setattr(containment, "BLOCK_NAMES", names_a_set)
    rng = random.Random(texts_a_block)
    word = lambda n: "".join(rng.choices("abé\U0001f600 ", k=n))
    texts = [(rng.choice(["g", "h", "no names", None]), i, word(rng.randint(0, 12))) for i in range(300)]
    texts += [("g", 5, None), ("g", None, "ab"), ("h", 7, "ba"), ("h", 7, "ba")]
    names = [(rng.choice(["g", "g", "h", "no texts"]), word(rng.randint(0, 3)), i) for i in range(40)]
    names += [("g", None, 1), (None, "a", 2), names[0]]
    pairs = containment.contains_pairs(
        spark.createDataFrame(texts, "log_id string, line_no int, line string").repartition(3),
        spark.createDataFrame(names, "log_id string, file_name string, size int"), "log_id", ["line_no"], "line", "file_name")
    assert pairs.columns == ["log_id", "line_no", "file_name", "size"]
    want = Counter((p, i, n, size) for p, i, t in texts for q, n, size in names if p and p == q and n and t and n in t)
    assert Counter(map(tuple, pairs.collect())) == want and len(want) > 100


def test_threads_end_at_any_white_space(spark):
    lines = ["\v\t10:00 \f[T-1]\vprocessing file name: a", "10:01 [T-1] Processing File Name: b", "\rprocessing\nfile name", "processing file name"]
    rows = spark.createDataFrame([("l", i, t) for i, t in enumerate(lines)], "log_id string, line_no long, line string")
    assert {tuple(r) for r in L.thread_usage(rows).collect()} == {("l", "[T-1]", 2), ("l", "file", 1)}

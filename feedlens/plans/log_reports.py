"""Log analytics jobs over the ``log_lines`` table (and ``audit_log`` for tracing).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The report
jobs also write pipe-separated files under a fresh folder of the session's
checkpoint root and return a manifest of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import keyword_logs as K
from feedlens.operators import logs as L
from feedlens.plans.audit_reports import DEFAULT_RUN
from feedlens.session import materialize, new_work_dir
from feedlens.sinks.reports import write_psv
from feedlens.sources.tables import Tables, spread


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(Tables(spark, tables_dir).log_lines)


def log_timestamps(spark, tables_dir):
    return L.log_timestamps(_lines(spark, tables_dir))


def log_context(spark, tables_dir):
    return L.log_context(_lines(spark, tables_dir))


def log_file_refs(spark, tables_dir):
    return L.log_file_refs(_lines(spark, tables_dir))


def log_labels(spark, tables_dir):
    return L.log_labels(_lines(spark, tables_dir))


def log_relevant_events(spark, tables_dir):
    return L.log_relevant_events(_lines(spark, tables_dir))


def log_file_events(spark, tables_dir):
    return L.log_file_events(_lines(spark, tables_dir))


def log_job_events(spark, tables_dir):
    return L.log_job_events(_lines(spark, tables_dir))


def log_write_events(spark, tables_dir):
    return L.log_write_events(_lines(spark, tables_dir))


def count_in_intervals(spark, tables_dir):
    return L.count_in_intervals(_lines(spark, tables_dir))


def log_summary(spark, tables_dir):
    return L.log_summary(_lines(spark, tables_dir))


def thread_usage(spark, tables_dir):
    return L.thread_usage(_lines(spark, tables_dir))


def file_timeline(spark, tables_dir):
    return L.file_timeline(_lines(spark, tables_dir))


def file_latest_milestones(spark, tables_dir):
    return K.file_latest_milestones(_lines(spark, tables_dir))


def file_lifecycle(spark, tables_dir):
    return K.file_lifecycle(_lines(spark, tables_dir))


def classify_file_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_file_events")


def classify_job_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_job_events")


def classify_write_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_write_events")


def classify_archive_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_archive_events")


def classify_completion_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_completion_events")


def classify_processing_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_processing_events")


def classify_transform_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_transform_events")


def classify_write_paths(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_write_paths")


def classify_runtime_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_runtime_events")


def classify_move_paths(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_move_paths")


def classify_size_events(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_size_events")


def classify_categories(spark, tables_dir):
    return K.classify(_lines(spark, tables_dir), "classify_categories")


def classify_audit_events(spark, tables_dir):
    return K.classify_audit_events(_lines(spark, tables_dir))


def file_load_trace(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Each data file of a run traced across its audit rows and its own log."""
    from feedlens.operators.trace import file_load_trace as trace
    t = Tables(spark, tables_dir)
    return trace(t.audit_log, t.log_lines, run)


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], purpose: str) -> DataFrame:
    """Write each report as one file and return the manifest: report, path and data_rows."""
    folder = new_work_dir(spark, purpose)
    rows = [(name, f"{folder}/{name}.psv", write_psv(df, f"{folder}/{name}.psv")) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, path string, data_rows bigint")


def log_timeline_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant events, file events, job and write events, file timelines and the
    summary of every log, written as pipe-separated reports. Returns the manifest.

    The lines are parsed once and staged as Parquet under the checkpoint root;
    every report reads that copy.
    """
    parsed = materialize(L.parsed_lines(_lines(spark, tables_dir)), "parsed-lines")
    reports = {
        "relevant_events": L.log_relevant_events(parsed),
        "file_events": L.file_events(parsed),
        "job_events": L.log_job_events(parsed),
        "write_events": L.log_write_events(parsed),
        "file_timeline": L.file_timeline(parsed),
        "log_summary": L.log_summary(parsed),
    }
    return _write_reports(spark, reports, "log-timeline-reports")


def keyword_log_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen keyword presets, thread usage and both per-file milestone tables,
    written as pipe-separated reports. Returns the manifest.

    The fields that all presets share are worked out once and staged with the lines.
    """
    lines = _lines(spark, tables_dir)
    staged = materialize(K.with_line_fields(lines), "line-fields")
    reports = {name: K.classify(staged, name) for name in K.PRESETS}
    reports["classify_audit_events"] = K.classify_audit_events(staged)
    reports["thread_usage"] = L.thread_usage(lines)
    reports["file_latest_milestones"] = K.file_latest_milestones(lines)
    reports["file_lifecycle"] = K.file_lifecycle(lines)
    return _write_reports(spark, reports, "keyword-log-reports")

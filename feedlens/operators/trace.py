"""Trace each data file of a run across the audit log and the run's own log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.common import count_where, sum_or_zero
from feedlens.operators.audit import run_pp_rows
from feedlens.operators.logs import file_events, parsed_lines


def file_load_trace(audit: DataFrame, lines: DataFrame, run: str,
                    default_year: int | None = 2026) -> DataFrame:
    """One row per file name seen in the run's load rows or its log's file events.

    Both sides are aggregated per file before a full outer join, so the join
    sees one row per file on each side.
    """
    a = (run_pp_rows(audit, run).filter(F.col("file_name").isNotNull())
         .groupBy("file_name").agg(
             F.count(F.lit(1)).alias("audit_rows"),
             count_where(F.upper("status") == "SUCCESS").alias("audit_success_rows"),
             sum_or_zero("record_count").alias("total_record_count"),
             F.min("created_time").alias("first_audit_time"),
             F.max("created_time").alias("last_audit_time")))
    ev = file_events(parsed_lines(lines.filter(F.col("log_id") == F.lit(run)), default_year))
    g = ev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("log_event_rows"),
        count_where(F.col("event_type") == "FAILURE_ERROR").alias("log_failure_events"),
        F.min("ts").alias("first_log_time"),
        F.max("ts").alias("last_log_time"))
    j = a.join(g, on="file_name", how="full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "file_name",
        *[F.coalesce(c, zero).alias(c) for c in ("audit_rows", "audit_success_rows",
                                                  "total_record_count")],
        "first_audit_time", "last_audit_time",
        *[F.coalesce(c, zero).alias(c) for c in ("log_event_rows", "log_failure_events")],
        "first_log_time", "last_log_time")

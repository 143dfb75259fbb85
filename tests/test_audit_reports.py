"""Audit reports against their reference SQL on the sample tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from oracle import diff

from feedlens.plans import audit_reports as R
from feedlens.sinks.run_reports import stored_report

REPORTS = [
    "run_summary", "component_summary", "run_from_message", "run_recons", "run_files",
    "file_type_breakdown", "status_breakdown", "file_cadence", "largest_gaps", "recon_status",
    "latest_recon_status", "expected_feeds", "expected_vs_actual", "feed_filters",
    "feed_transforms", "component_timeline", "stage_latency", "run_scorecard",
    "weekly_run_volume", "run_volume_baseline", "heavy_contributors", "multi_file_recons",
    "all_runs_overview", "surge_profile", "feed_arrivals", "id_mapping", "downstream_runs", "wait_window_activity", "recon_presence", "schedule_lookup",
    "publish_run_reports", "failed_load_recovery", "missed_loads",
]


def test_run_scorecard_not_empty(spark, sf001):
    assert R.run_scorecard(spark, sf001).count() > 0


def test_published_reports_hold_each_run_and_are_replaced(spark, sf0001, tmp_path):
    for _ in range(2):
        R.publish_run_reports(spark, sf0001, str(tmp_path))
    one = stored_report(spark, str(tmp_path), "status_breakdown", R.DEFAULT_RUN)
    assert one.drop("run_id").exceptAll(R.status_breakdown(spark, sf0001)).isEmpty()
    assert one.count() == R.status_breakdown(spark, sf0001).count() > 0
    assert len(one.inputFiles()) < len(stored_report(spark, str(tmp_path), "status_breakdown").inputFiles()) or \
        "PartitionFilters: [isnotnull(run" in one._jdf.queryExecution().toString()

"""Audit report jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns the report DataFrame. The
report parameters (run, time window, as-of date, environment) are keyword
arguments; their defaults are the ones the standard daily report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import audit as A
from feedlens.operators import loads as L
from feedlens.operators import runs as R
from feedlens.session import new_work_dir
from feedlens.sinks.run_reports import control_totals, publish
from feedlens.sources.tables import Tables, register_tables
from feedlens.sources.tables import table_columns as column_dictionary

DEFAULT_RUN = "application_1767225600000_0000002"
DEFAULT_WINDOW = ("2026-01-01 00:00:00", "2026-04-01 00:00:00")
DEFAULT_AS_OF = "2026-03-25"
DEFAULT_ENV = "ALL"
DEFAULT_DATABASE = "feeds"


def table_columns(spark: SparkSession, tables_dir: str,
                  database: str = DEFAULT_DATABASE) -> DataFrame:
    """Register the domain tables in ``database`` and list their columns."""
    register_tables(spark, tables_dir, database)
    return column_dictionary(spark, database)


def run_summary(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.run_summary(Tables(spark, tables_dir).audit_log, run)


def component_summary(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.component_summary(Tables(spark, tables_dir).audit_log, run)


def run_from_message(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN,
                     window=DEFAULT_WINDOW) -> DataFrame:
    return A.run_from_message(Tables(spark, tables_dir).audit_log, run, *window)


def run_recons(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.run_recons(Tables(spark, tables_dir).audit_log, run)


def run_files(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.run_files(Tables(spark, tables_dir).audit_log, run)


def file_type_breakdown(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.file_type_breakdown(Tables(spark, tables_dir).audit_log, run)


def status_breakdown(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.status_breakdown(Tables(spark, tables_dir).audit_log, run)


def file_cadence(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.file_cadence(Tables(spark, tables_dir).audit_log, run)


def largest_gaps(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return A.largest_gaps(Tables(spark, tables_dir).audit_log, run)


def recon_status(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.recon_status(t.audit_log, t.recon_registry, run)


def latest_recon_status(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.latest_recon_status(t.audit_log, t.recon_history, run)


def expected_feeds(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.expected_feeds(t.audit_log, t.feed_config, run)


def expected_vs_actual(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.expected_vs_actual(t.audit_log, t.feed_config, run)


def feed_filters(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.feed_filters(t.audit_log, t.feed_config, t.feed_rules, run)


def feed_transforms(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.feed_transforms(t.audit_log, t.feed_config, t.feed_rules, run)


def component_timeline(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN,
                       window=DEFAULT_WINDOW) -> DataFrame:
    return A.component_timeline(Tables(spark, tables_dir).audit_log, run, *window)


def stage_latency(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN,
                  window=DEFAULT_WINDOW) -> DataFrame:
    return A.stage_latency(Tables(spark, tables_dir).audit_log, run, *window)


def run_scorecard(spark: SparkSession, tables_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.run_scorecard(t.audit_log, t.recon_registry, t.feed_config, run)


def weekly_run_volume(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return A.weekly_run_volume(Tables(spark, tables_dir).audit_log, as_of)


def run_volume_baseline(spark: SparkSession, tables_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return A.run_volume_baseline(Tables(spark, tables_dir).audit_log, as_of)


def heavy_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = Tables(spark, tables_dir).audit_log
    return A.heavy_contributors(audit, A.target_recon_cob(audit))


def multi_file_recons(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = Tables(spark, tables_dir).audit_log
    return A.multi_file_recons(audit, A.target_recon_cob(audit))


def id_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit = t.audit_log
    runs = t.engine_runs
    lookups = {
        "maps_to_engine_runs_reconciliation_id": runs.select("reconciliation_id"),
        "maps_to_engine_runs_id": runs.select("id"),
        "maps_to_recon_schedule_reconid": t.recon_schedule.select("reconid"),
        "maps_to_recon_registry_recon_id": t.recon_registry.select("recon_id"),
        "maps_to_feed_config_reconid": t.feed_config.select("reconid"),
    }
    return A.id_mapping(audit, A.target_recon_cob(audit), lookups)


def downstream_runs(spark: SparkSession, tables_dir: str, hours: int = 12) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit = t.audit_log
    return A.downstream_runs(audit, A.target_recon_cob(audit), t.engine_runs, hours)


def wait_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = Tables(spark, tables_dir).audit_log
    return A.wait_window_activity(audit, A.target_recon_cob(audit))


def recon_presence(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit = t.audit_log
    return A.recon_presence(audit, t.engine_runs, t.recon_schedule,
                            A.busiest_recon_text(audit), env, as_of)


def schedule_lookup(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.schedule_lookup(t.recon_schedule, A.busiest_recon_text(t.audit_log), env)


def approx_distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_files(Tables(spark, tables_dir).audit_log)


def recon_day_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedlens.streaming.lifecycle import parse_lifecycle_events
    t = Tables(spark, tables_dir)
    return A.recon_day_health(t.audit_log, parse_lifecycle_events(t.lifecycle_messages))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"A", "F", "Tables"}]


def all_runs_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.all_runs_overview(Tables(spark, tables_dir).audit_log)


def surge_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.surge_profile(t.audit_log, t.engine_runs)


def feed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.feed_arrivals(t.audit_log, t.feed_config)


def publish_run_reports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The standard reports of every run, stored under ``root`` for look-up, with their control totals.

    ``feedlens.sinks.run_reports.stored_report`` reads them back. Another run of the job with the same ``root`` takes
    the place of all five.
    """
    t = Tables(spark, tables_dir)
    root = root or new_work_dir(spark, "run-reports")
    publish(spark, {
        "component_summary": A.component_summary(t.audit_log, None),
        "run_recons": A.run_recons(t.audit_log, None),
        "file_type_breakdown": A.file_type_breakdown(t.audit_log, None),
        "status_breakdown": A.status_breakdown(t.audit_log, None),
        "run_scorecard": A.run_scorecard(t.audit_log, t.recon_registry, t.feed_config, None)}, root)
    return control_totals(spark, t.audit_log, root, {"run_scorecard": "actual_total_record_count"})


def failed_load_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.failed_load_recovery(Tables(spark, tables_dir).audit_log)


def missed_loads(spark: SparkSession, tables_dir: str, first_day: str = "2026-01-05",
                 last_day: str = "2026-03-28") -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.missed_loads(t.recon_schedule, t.audit_log, first_day, last_day)

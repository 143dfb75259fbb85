"""Audit-log reports: what a loader run did, per component, recon, file and day.

``audit`` is the loader audit log (one row per component event: run, recon,
business date, component, status, file, record count and times). A *run* is
one Spark application id. File loads ("PP" rows) are rows of the two
pre-processor components. Every report is a DataFrame plan: filters on the raw
``run_id`` and ``comp_nm`` columns reach the Parquet scan, aggregates are
partial (map-side) before their shuffle, and lookups of small dimension tables
are joins that adaptive execution may turn into broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.common import (
    MERGE_SUCCESS_STATUSES, TIMELINE_COMPONENTS, application_id, cob_key, count_where,
    decimal_text, is_pp, may_name_application, span_hours, span_minutes, sum_or_zero, week_start,
)
from feedlens.operators.ordering import previous_in_order, running_total


def _ts(value: str | dt.datetime | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def _monday(as_of: str | dt.date) -> dt.datetime:
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    d = d - dt.timedelta(days=d.weekday())
    return dt.datetime(d.year, d.month, d.day)


def run_rows(audit: DataFrame, run: str | None) -> DataFrame:
    """The rows of one run (run_id compared exactly), or of every run that has an id."""
    return audit.filter(F.col("run_id").isNotNull() if run is None else F.col("run_id") == F.lit(run))


def run_pp_rows(audit: DataFrame, run: str | None) -> DataFrame:
    """File-load rows of one run or of all (component compared exactly)."""
    return run_rows(audit, run).filter(is_pp())


def run_recon_ids(audit: DataFrame, run: str | None) -> DataFrame:
    """Distinct non-NULL recon ids that a run, or any run, loaded; column ``recon_id``."""
    return (run_pp_rows(audit, run).filter(F.col("recon_id").isNotNull())
            .select("recon_id").distinct())


# ---------------------------------------------------------------- run level

def run_summary(audit: DataFrame, run: str) -> DataFrame:
    """One row for the run: PP rows, distinct recons and files, records, span."""
    return (run_pp_rows(audit, run).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("audit_row_count"),
        F.count_distinct("recon_id").alias("distinct_recon_count"),
        F.count_distinct("file_name").alias("distinct_file_count"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.min("created_time").alias("first_audit_time"),
        F.max("created_time").alias("last_audit_time"),
    ).withColumn("app_span_minutes", span_minutes("first_audit_time", "last_audit_time"))
     .withColumn("app_span_hours", span_hours("first_audit_time", "last_audit_time")))


def component_summary(audit: DataFrame, run: str | None) -> DataFrame:
    """Per component and status (as written) of all the run's rows; without a run, of every run."""
    return (run_rows(audit, run)
            .groupBy("run_id", "comp_nm", "status").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("recon_id").alias("distinct_recon_count"),
                F.count_distinct("file_name").alias("distinct_file_count"),
                sum_or_zero("record_count").alias("total_record_count"),
                F.min("created_time").alias("first_time"),
                F.max("created_time").alias("last_time"))
            .withColumn("span_minutes", span_minutes("first_time", "last_time")))


def run_from_message(audit: DataFrame, run: str, start, end) -> DataFrame:
    """Rows whose message names the run, per component and status, in [start, end).

    Recovers rows whose ``run_id`` column is missing or wrong.
    """
    rows = audit.filter((F.col("created_time") >= _ts(start)) & (F.col("created_time") < _ts(end))
                        & F.col("message").contains(run))
    rows = rows.withColumn("extracted_application_id", application_id("message"))
    return (rows.filter(F.col("extracted_application_id") == F.lit(run))
            .groupBy("extracted_application_id", "comp_nm", "status").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("recon_id").alias("distinct_recon_count"),
                F.count_distinct("file_name").alias("distinct_file_count"),
                F.min("created_time").alias("first_time"),
                F.max("created_time").alias("last_time")))


def _status_counts(prefix_success: str, prefix_failed: str) -> list[Column]:
    up = F.upper(F.col("status"))
    return [count_where(up == "SUCCESS").alias(prefix_success),
            count_where(up == "FAILED").alias(prefix_failed)]


def run_recons(audit: DataFrame, run: str | None) -> DataFrame:
    """Per (recon, business date as written) of the run's loads; without a run, of every run's."""
    out = (run_pp_rows(audit, run).groupBy("recon_id", "cob_date", "run_id").agg(
        F.max("recon_name").alias("recon_name"),
        F.count(F.lit(1)).alias("feed_file_row_count"),
        F.count_distinct("file_name").alias("distinct_file_count"),
        F.count_distinct("file_type").alias("distinct_file_type_count"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.min("created_time").alias("first_file_time"),
        F.max("created_time").alias("last_file_time"),
        *_status_counts("success_file_count", "failed_file_count")))
    return out.select(
        "recon_id", "recon_name", "cob_date", "run_id", "feed_file_row_count",
        "distinct_file_count", "distinct_file_type_count", "total_record_count",
        "first_file_time", "last_file_time",
        span_minutes("first_file_time", "last_file_time").alias("recon_span_minutes"),
        "success_file_count", "failed_file_count",
        (F.col("feed_file_row_count") - F.col("success_file_count") - F.col("failed_file_count"))
        .alias("other_status_count"))


def run_files(audit: DataFrame, run: str) -> DataFrame:
    """Every file-load row of the run, by time, recon, file."""
    return (run_pp_rows(audit, run)
            .select("run_id", "recon_id", "recon_name", "cob_date", "comp_nm", "status",
                    "file_name", "file_type", "record_count", "created_time", "message")
            .orderBy(F.col("created_time").asc_nulls_last(), F.col("recon_id").asc_nulls_last(),
                     F.col("file_name").asc_nulls_last()))


def file_type_breakdown(audit: DataFrame, run: str | None) -> DataFrame:
    """Per (recon, file type, status) of the run's loads; without a run, of every run's, with run_id first."""
    return (run_pp_rows(audit, run).groupBy("run_id", "recon_id", "file_type", "status").agg(
        F.max("recon_name").alias("recon_name"),
        F.count(F.lit(1)).alias("feed_file_count"),
        F.count_distinct("file_name").alias("distinct_file_count"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.min("created_time").alias("first_file_time"),
        F.max("created_time").alias("last_file_time"),
    ).select(*(["run_id"] if run is None else []), "recon_id", "recon_name", "file_type", "status", "feed_file_count",
             "distinct_file_count", "total_record_count", "first_file_time", "last_file_time"))


def status_breakdown(audit: DataFrame, run: str | None) -> DataFrame:
    """Per (recon, status as written) of the run's loads; without a run, of every run's, with run_id first."""
    return (run_pp_rows(audit, run).groupBy("run_id", "recon_id", "status").agg(
        F.max("recon_name").alias("recon_name"),
        F.count(F.lit(1)).alias("status_row_count"),
        F.count_distinct("file_name").alias("distinct_file_count"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.min("created_time").alias("first_status_time"),
        F.max("created_time").alias("last_status_time"),
    ).select(*(["run_id"] if run is None else []), "recon_id", "recon_name", "status", "status_row_count", "distinct_file_count",
             "total_record_count", "first_status_time", "last_status_time"))


# Load order within a run: time, recon, file (NULLs last), then the row id.
_LOAD_ORDER = [("created_time", True), ("recon_id", True), ("file_name", True), ("audit_seq", True)]


def _with_previous_load(audit: DataFrame, run: str) -> DataFrame:
    rows = run_pp_rows(audit, run).select(
        "audit_seq", "run_id", "recon_id", "recon_name", "file_name", "file_type", "status",
        "created_time")
    return previous_in_order(
        rows, ["run_id"], _LOAD_ORDER, ["created_time", "file_name", "recon_id"],
        bucket=F.date_trunc("minute", F.col("created_time")))


def file_cadence(audit: DataFrame, run: str) -> DataFrame:
    """Each load of the run with the previous load's time, file, recon and the gap."""
    rows = _with_previous_load(audit, run)
    return rows.select(
        "audit_seq", "run_id", "recon_id", "recon_name", "file_name", "file_type", "status",
        F.col("created_time").alias("current_file_time"),
        F.col("prev_created_time").alias("previous_file_time"),
        F.col("prev_file_name").alias("previous_file_name"),
        F.col("prev_recon_id").alias("previous_recon_id"),
        F.when(F.col("_has_prev"), span_minutes("prev_created_time", "created_time"))
        .alias("gap_from_previous_file_minutes"))


def largest_gaps(audit: DataFrame, run: str) -> DataFrame:
    """Gaps between consecutive loads of the run, largest first; no limit."""
    rows = _with_previous_load(audit, run).filter(F.col("_has_prev"))
    return rows.select(
        "run_id",
        F.col("prev_recon_id").alias("previous_recon_id"),
        F.col("prev_file_name").alias("previous_file_name"),
        F.col("prev_created_time").alias("previous_file_time"),
        F.col("recon_id").alias("current_recon_id"),
        F.col("file_name").alias("current_file_name"),
        F.col("created_time").alias("current_file_time"),
        F.col("audit_seq").alias("current_audit_seq"),
        span_minutes("prev_created_time", "created_time").alias("gap_minutes"),
    ).orderBy(F.col("gap_minutes").desc_nulls_last(), F.col("current_audit_seq"))


# ------------------------------------------------------- recon definitions

REGISTRY_COLUMNS = ("recon_id", "rec_portal_id", "recon_name", "user_group", "recon_status",
                    "created_by", "created_ts", "modified_by", "modified_ts")


def recon_status(audit: DataFrame, registry: DataFrame, run: str) -> DataFrame:
    """Registry rows of the recons the run loaded."""
    return (registry.join(run_recon_ids(audit, run), on="recon_id", how="left_semi")
            .select(*REGISTRY_COLUMNS))


def latest_recon_status(audit: DataFrame, history: DataFrame, run: str) -> DataFrame:
    """Newest history row per recon the run loaded.

    Newest is the greatest coalesce(modified_ts, created_ts), both NULL last;
    ties go to the greatest rec_portal_id, then recon_status (NULL lowest), then
    the remaining columns so the pick is deterministic. One aggregate, no sort.
    """
    hist = history.join(run_recon_ids(audit, run), on="recon_id", how="left_semi")
    rank_key = F.struct(
        F.coalesce("modified_ts", "created_ts").alias("t"), F.col("rec_portal_id"),
        F.col("recon_status"), F.col("modified_ts"), F.col("created_ts"), F.col("recon_name"),
        F.col("user_group"), F.col("created_by"), F.col("modified_by"))
    picked = hist.groupBy("recon_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in REGISTRY_COLUMNS[1:]]), rank_key).alias("r"))
    return picked.select("recon_id", *[F.col("r")[c].alias(c) for c in REGISTRY_COLUMNS[1:]])


FEED_CONFIG_COLUMNS = ("reconid", "feed_id", "filepattern", "src_system_name", "delimiter",
                       "filetype", "created_time", "modified_time")


def expected_feeds(audit: DataFrame, feed_config: DataFrame, run: str) -> DataFrame:
    """Configured file patterns of the run's recons, repeated config rows kept."""
    recons = run_recon_ids(audit, run).withColumnRenamed("recon_id", "reconid")
    return feed_config.join(recons, on="reconid", how="left_semi").select(*FEED_CONFIG_COLUMNS)


def _expected_counts(feed_config: DataFrame) -> DataFrame:
    return feed_config.groupBy("reconid").agg(
        F.count_distinct("feed_id").alias("expected_feed_count"),
        F.count(F.lit(1)).alias("expected_file_pattern_count"))


def expected_vs_actual(audit: DataFrame, feed_config: DataFrame, run: str) -> DataFrame:
    """Per recon of the run: configured feed and pattern counts beside actual loads."""
    actual = run_pp_rows(audit, run).groupBy("recon_id").agg(
        F.max("recon_name").alias("recon_name"),
        F.count(F.lit(1)).alias("actual_feed_file_rows"),
        F.count_distinct("file_name").alias("actual_distinct_file_count"),
        F.count_distinct("file_type").alias("actual_distinct_file_type_count"),
        sum_or_zero("record_count").alias("actual_total_record_count"),
        F.min("created_time").alias("first_file_time"),
        F.max("created_time").alias("last_file_time"))
    recons = run_recon_ids(audit, run).withColumnRenamed("recon_id", "reconid")
    expected = _expected_counts(feed_config.join(recons, on="reconid", how="left_semi"))
    joined = actual.join(expected, actual["recon_id"] == expected["reconid"], "left")
    return joined.select(
        decimal_text(actual["recon_id"]).alias("recon_id"), "recon_name",
        F.coalesce("expected_feed_count", F.lit(0)).cast("bigint").alias("expected_feed_count"),
        F.coalesce("expected_file_pattern_count", F.lit(0)).cast("bigint")
        .alias("expected_file_pattern_count"),
        "actual_feed_file_rows", "actual_distinct_file_count", "actual_distinct_file_type_count",
        "actual_total_record_count", "first_file_time", "last_file_time",
        span_minutes("first_file_time", "last_file_time").alias("actual_recon_span_minutes"))


def _run_feeds(audit: DataFrame, feed_config: DataFrame, run: str) -> DataFrame:
    recons = run_recon_ids(audit, run).withColumnRenamed("recon_id", "reconid")
    return (feed_config.filter(F.col("side").isin("LEFT", "RIGHT"))
            .join(recons, on="reconid", how="left_semi")
            .select(F.col("reconid").alias("recon_id"), "side", "feed_id").distinct())


def feed_filters(audit: DataFrame, feed_config: DataFrame, feed_rules: DataFrame,
                 run: str) -> DataFrame:
    """Filter and aggregation settings of the LEFT and RIGHT feeds of the run's recons."""
    rules = feed_rules.filter(F.col("rule_kind") == "FILTER").select(
        "feed_id", "filtercriteriaxml", "aggregationinfo", "aggregatefiltercriteriaxml")
    return _run_feeds(audit, feed_config, run).join(rules, on="feed_id", how="left").select(
        "recon_id", "side", "feed_id", "filtercriteriaxml", "aggregationinfo",
        "aggregatefiltercriteriaxml")


def feed_transforms(audit: DataFrame, feed_config: DataFrame, feed_rules: DataFrame,
                    run: str) -> DataFrame:
    """Transformation XML of the LEFT and RIGHT feeds of the run's recons."""
    rules = feed_rules.filter(F.col("rule_kind") == "TRANSFORM").select(
        "feed_id", F.col("xmldata").alias("transformation_xml"))
    return _run_feeds(audit, feed_config, run).join(rules, on="feed_id", how="left").select(
        "recon_id", "side", "feed_id", "transformation_xml")


# ------------------------------------------------------------- cross-run

def component_timeline(audit: DataFrame, run: str, start, end) -> DataFrame:
    """Events of the eight pipeline components, any run, for the run's recons, in [start, end)."""
    rows = audit.filter((F.col("created_time") >= _ts(start)) & (F.col("created_time") < _ts(end))
                        & F.col("comp_nm").isin(*TIMELINE_COMPONENTS))
    return rows.join(run_recon_ids(audit, run), on="recon_id", how="left_semi").select(
        "audit_seq", "recon_id", "recon_name", "cob_date", "comp_nm", "status", "run_id",
        "file_name", "file_type", "record_count", "created_time", "message")


def stage_latency(audit: DataFrame, run: str, start, end) -> DataFrame:
    """Per recon of the run: first merge success (any run) to the run's first load."""
    rows = audit.filter((F.col("created_time") >= _ts(start)) & (F.col("created_time") < _ts(end)))
    rows = rows.join(run_recon_ids(rows, run), on="recon_id", how="left_semi")
    in_run = is_pp() & (F.col("run_id") == F.lit(run))
    merged = (F.col("comp_nm") == "DataMerger") & F.upper("status").isin(*MERGE_SUCCESS_STATUSES)
    agg = rows.groupBy("recon_id").agg(
        F.max("recon_name").alias("recon_name"),
        F.min(F.when(merged, F.col("created_time"))).alias("datamerger_success_time"),
        F.min(F.when(in_run, F.col("created_time"))).alias("dpp_first_file_time"),
        F.max(F.when(in_run, F.col("created_time"))).alias("dpp_last_file_time"),
        count_where(in_run).alias("dpp_file_rows"))
    return agg.select(
        decimal_text("recon_id").alias("recon_id"), "recon_name", "datamerger_success_time",
        "dpp_first_file_time", "dpp_last_file_time", "dpp_file_rows",
        span_minutes("datamerger_success_time", "dpp_first_file_time")
        .alias("datamerger_to_dpp_first_file_minutes"),
        span_minutes("dpp_first_file_time", "dpp_last_file_time").alias("dpp_span_minutes"))


def run_scorecard(audit: DataFrame, registry: DataFrame, feed_config: DataFrame,
                  run: str | None) -> DataFrame:
    """Per (recon, business date) of the run, or of every run: actuals, expectations, registry status, verdict.

    Verdict: HAS_FAILURE if any load failed, else ALL_SUCCESS if every load
    succeeded, else CHECK_STATUS.
    """
    pp = run_pp_rows(audit, run)
    actual = pp.groupBy("run_id", "recon_id", "cob_date").agg(
        F.max("recon_name").alias("recon_name"),
        F.count(F.lit(1)).alias("actual_feed_file_rows"),
        F.count_distinct("file_name").alias("actual_distinct_file_count"),
        sum_or_zero("record_count").alias("actual_total_record_count"),
        F.min("created_time").alias("first_file_time"),
        F.max("created_time").alias("last_file_time"),
        *_status_counts("success_count", "failed_count"))
    recons = run_recon_ids(audit, run)
    expected = _expected_counts(
        feed_config.join(recons.withColumnRenamed("recon_id", "reconid"), "reconid", "left_semi"))
    reg = (registry.join(recons, "recon_id", "left_semi")
           .select(F.col("recon_id").alias("reg_recon_id"), "rec_portal_id", "user_group",
                   "recon_status"))
    joined = (actual.join(reg, actual["recon_id"] == reg["reg_recon_id"], "left")
              .join(expected, actual["recon_id"] == expected["reconid"], "left"))
    verdict = (F.when(F.col("failed_count") > 0, "HAS_FAILURE")
               .when(F.col("success_count") == F.col("actual_feed_file_rows"), "ALL_SUCCESS")
               .otherwise("CHECK_STATUS"))
    return joined.select(
        "run_id", decimal_text(actual["recon_id"]).alias("recon_id"),
        "recon_name", "rec_portal_id", "user_group", "recon_status", "cob_date",
        F.coalesce("expected_feed_count", F.lit(0)).cast("bigint").alias("expected_feed_count"),
        F.coalesce("expected_file_pattern_count", F.lit(0)).cast("bigint")
        .alias("expected_file_pattern_count"),
        "actual_feed_file_rows", "actual_distinct_file_count", "actual_total_record_count",
        "first_file_time", "last_file_time",
        span_minutes("first_file_time", "last_file_time").alias("dpp_span_minutes"),
        "success_count", "failed_count", verdict.alias("app_recon_result"))


# --------------------------------------------------------- weekly volume

def _message_run_loads(audit: DataFrame, since: dt.datetime) -> DataFrame:
    rows = audit.filter(is_pp() & (F.col("start_time") >= _ts(since))
                        & may_name_application("message"))
    rows = rows.withColumn("spark_application_id", application_id("message"))
    return rows.filter(F.col("spark_application_id").isNotNull())


def weekly_run_volume(audit: DataFrame, as_of) -> DataFrame:
    """Per run named in load messages, loads since Monday of as_of's week."""
    rows = _message_run_loads(audit, _monday(as_of))
    return (rows.groupBy("spark_application_id").agg(
        F.count(F.lit(1)).alias("dpp_file_load_rows"),
        F.count_distinct("recon_id").alias("distinct_recon_count"),
        F.count_distinct(cob_key()).alias("distinct_cob_count"),
        sum_or_zero("record_count").alias("total_dpp_record_count"),
        F.max(F.coalesce("record_count", F.lit(0))).cast("bigint")
        .alias("max_single_recon_record_count"),
        F.min("start_time").alias("first_dpp_audit_time"),
        F.max("start_time").alias("last_dpp_audit_time"))
        .withColumn("dpp_audit_span_minutes",
                    span_minutes("first_dpp_audit_time", "last_dpp_audit_time")))


def run_volume_baseline(audit: DataFrame, as_of) -> DataFrame:
    """Per run named in load messages, loads since the previous week's Monday."""
    rows = _message_run_loads(audit, _monday(as_of) - dt.timedelta(days=7))
    return (rows.groupBy("spark_application_id").agg(
        F.count(F.lit(1)).alias("dpp_file_load_rows"),
        F.count_distinct("recon_id").alias("distinct_recon_count"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.max(F.coalesce("record_count", F.lit(0))).cast("bigint")
        .alias("max_single_recon_record_count"),
        F.min("start_time").alias("first_dpp_time"),
        F.max("start_time").alias("last_dpp_time"))
        .withColumn("dpp_audit_span_minutes", span_minutes("first_dpp_time", "last_dpp_time")))


def approx_distinct_files(audit: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct files loaded per recon and week, over the whole history.

    A DataSketches HLL sketch per group, merged map-side, so a hot recon's
    weeks never gather their file names in one task. Small groups stay in
    the sketch's exact coupon list (no register collisions); large ones use
    2^``lg_config_k`` registers, a relative standard error of about
    1.04 / 2^(k/2) (0.4% at k = 16). The row count is exact.
    """
    rows = audit.filter(is_pp() & F.col("recon_id").isNotNull() & F.col("created_time").isNotNull())
    return rows.groupBy("recon_id", week_start("created_time").alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("file_name", lg_config_k))
        .cast("double").alias("approx_distinct_files"),
        F.count(F.lit(1)).alias("pp_rows"))


# ------------------------------------------------ target recon and date

def busiest_recon(audit: DataFrame) -> DataFrame:
    """One row, ``recon_id``: the most frequent non-NULL recon id (ties: smallest)."""
    return (audit.filter(F.col("recon_id").isNotNull()).groupBy("recon_id").count()
            .orderBy(F.col("count").desc(), F.col("recon_id").asc()).limit(1).select("recon_id"))


def _pp_with_app(audit: DataFrame) -> DataFrame:
    return (audit.filter(is_pp() & may_name_application("message"))
            .withColumn("spark_application_id", application_id("message"))
            .filter(F.col("spark_application_id").isNotNull())
            .withColumn("cob_date_key", cob_key()))


def target_recon_cob(audit: DataFrame) -> DataFrame:
    """One row (target_recon bigint, target_cob string).

    The recon is the busiest one; the date is the most frequent business-date
    key of its loads that name a run (ties: smallest).
    """
    recon = busiest_recon(audit).withColumnRenamed("recon_id", "target_recon")
    loads = _pp_with_app(audit).filter(F.col("cob_date_key").isNotNull())
    loads = loads.join(F.broadcast(recon), loads["recon_id"] == recon["target_recon"], "left_semi")
    cob = (loads.groupBy("cob_date_key").count()
           .orderBy(F.col("count").desc(), F.col("cob_date_key").asc()).limit(1)
           .select(F.col("cob_date_key").alias("target_cob")))
    return recon.crossJoin(cob)


def target_run_loads(audit: DataFrame, target: DataFrame) -> DataFrame:
    """Loads that name a run which loaded the target recon and date."""
    loads = _pp_with_app(audit)
    t = F.broadcast(target)
    runs = (loads.join(t, (loads["recon_id"] == t["target_recon"])
                       & (loads["cob_date_key"] == t["target_cob"]), "left_semi")
            .select("spark_application_id").distinct())
    return (loads.join(runs, on="spark_application_id", how="left_semi")
            .withColumn("dpp_recon_id", decimal_text("recon_id")))


_GROUP = ["spark_application_id", "dpp_recon_id", "cob_date_key"]


def multi_file_recons(audit: DataFrame, target: DataFrame) -> DataFrame:
    """Groups of the target runs loaded from more than one audit row."""
    return (target_run_loads(audit, target).groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("dpp_file_load_rows"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.min("start_time").alias("first_dpp_time"),
        F.max("start_time").alias("last_dpp_time"))
        .filter(F.col("dpp_file_load_rows") > 1))


def heavy_contributors(audit: DataFrame, target: DataFrame) -> DataFrame:
    """Every group of the target runs ranked by record volume, one ranking for all.

    Groups of one volume share a rank. It comes from running counts over ranges of the distinct volumes, so no task
    holds them all.
    """
    groups = target_run_loads(audit, target).groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("dpp_file_load_rows"),
        sum_or_zero("record_count").alias("total_record_count"),
        F.max(F.coalesce("record_count", F.lit(0))).cast("bigint").alias("max_record_count"),
        F.min("start_time").alias("first_dpp_time"),
        F.max("start_time").alias("last_dpp_time"))
    volumes = groups.groupBy("total_record_count").agg(F.count(F.lit(1)).alias("_groups"))
    ranked = running_total(volumes.withColumn("_least", -F.col("total_record_count")), [("_least", False)], "_groups")
    ranks = ranked.select("total_record_count", (F.col("total") - F.col("_groups") + 1).cast("int").alias("record_volume_rank"))
    return groups.join(ranks, "total_record_count").select(
        *_GROUP, "dpp_file_load_rows", "total_record_count", "max_record_count", "record_volume_rank",
        "first_dpp_time", "last_dpp_time")


def _target_groups(audit: DataFrame, target: DataFrame) -> DataFrame:
    return target_run_loads(audit, target).groupBy(*_GROUP).agg(
        F.max(F.coalesce("record_count", F.lit(0))).cast("bigint").alias("dpp_record_count"),
        F.min("start_time").alias("dpp_first_time"),
        F.max("start_time").alias("dpp_last_time"))


def id_mapping(audit: DataFrame, target: DataFrame, lookups: dict[str, Column | DataFrame]) -> DataFrame:
    """For the target-run groups, 'Y'/'N' per lookup column holding the recon id.

    ``lookups`` maps a flag name to a one-column DataFrame of key values; they
    are trimmed decimal text and made distinct, so repeats do not multiply rows.
    """
    out = _target_groups(audit, target)
    for flag, keys in lookups.items():
        k = keys.select(F.trim(F.col(keys.columns[0]).cast("string")).alias("_k")).distinct()
        k = k.withColumn(flag, F.lit("Y"))
        out = (out.join(k, out["dpp_recon_id"] == k["_k"], "left").drop("_k")
               .withColumn(flag, F.coalesce(F.col(flag), F.lit("N"))))
    return out


def downstream_runs(audit: DataFrame, target: DataFrame, engine_runs: DataFrame,
                    hours: int = 12) -> DataFrame:
    """For the target-run groups, engine runs of the recon starting in [first load, +hours)."""
    groups = _target_groups(audit, target)
    runs = engine_runs.select(
        F.col("id").alias("engine_run_id"), "reconciliation_id", "reconname", "recontype",
        "runstatus", F.col("starttime").alias("reconengine_starttime"),
        F.col("endtime").alias("reconengine_endtime"), "leftsrcfile", "rightsrcfile",
        "leftrecordcount", "rightrecordcount", "loadid", "triggerid", "message",
        decimal_text("reconciliation_id").alias("_rk"))
    cond = ((groups["dpp_recon_id"] == runs["_rk"])
            & (runs["reconengine_starttime"] >= groups["dpp_first_time"])
            & (runs["reconengine_starttime"]
               < groups["dpp_first_time"] + F.make_dt_interval(F.lit(0), F.lit(hours))))
    return groups.join(runs, cond, "left").drop("_rk")


def wait_window_activity(audit: DataFrame, target: DataFrame) -> DataFrame:
    """Loads of all recons between the target's first merge success and first load success."""
    t = F.broadcast(target)
    rows = audit.join(t, (audit["recon_id"] == t["target_recon"])
                      & (F.replace(audit["cob_date"], F.lit("-"), F.lit("")) == t["target_cob"]),
                      "left_semi")
    ok = F.col("status") == "SUCCESS"
    bounds = rows.agg(
        F.min(F.when((F.col("comp_nm") == "DataMerger") & ok, F.col("start_time"))).alias("lo"),
        F.min(F.when(is_pp() & ok, F.col("start_time"))).alias("hi"))
    loads = audit.filter(is_pp())
    b = F.broadcast(bounds)
    return loads.join(b, (loads["start_time"] >= b["lo"]) & (loads["start_time"] <= b["hi"]),
                      "inner").select(
        "audit_seq", "comp_nm", "recon_id", "cob_date", "start_time", "status", "record_count",
        "message")


def recon_presence(audit: DataFrame, engine_runs: DataFrame, schedule: DataFrame,
                   recon: DataFrame, env: str, as_of) -> DataFrame:
    """Where a recon was last seen: merger rows and engine runs this week, schedule rows.

    ``recon`` is a one-row DataFrame with a text column ``recon``.
    """
    week_lo = _monday(as_of)
    week_hi = week_lo + dt.timedelta(days=7)
    r = F.broadcast(recon)

    def in_week(c):
        return (F.col(c) >= _ts(week_lo)) & (F.col(c) < _ts(week_hi))

    merges = audit.filter((F.col("comp_nm") == "DataMerger") & in_week("created_time"))
    merges = merges.join(r, decimal_text(merges["recon_id"]) == r["recon"], "inner")
    merges = merges.groupBy("recon").agg(
        F.min("created_time").alias("min_seen_ts"), F.max("created_time").alias("max_seen_ts"),
        F.count(F.lit(1)).alias("record_count"))
    merges = merges.select(F.lit("DATAMERGE").alias("source_table"), F.col("recon").alias("reconid"),
                           F.lit(None).cast("string").alias("env"), "min_seen_ts", "max_seen_ts",
                           "record_count")

    runs = engine_runs.filter(in_week("starttime"))
    runs = runs.join(r, decimal_text(runs["reconciliation_id"]) == r["recon"], "inner")
    runs = runs.groupBy("recon").agg(
        F.min("starttime").alias("min_seen_ts"),
        F.max(F.coalesce("endtime", "starttime")).alias("max_seen_ts"),
        F.count(F.lit(1)).alias("record_count"))
    runs = runs.select(F.lit("ENGINE_RUNS").alias("source_table"), F.col("recon").alias("reconid"),
                       F.lit(None).cast("string").alias("env"), "min_seen_ts", "max_seen_ts",
                       "record_count")

    sched = schedule_lookup(schedule, recon, env)
    sched = sched.groupBy("reconid", "env").agg(
        F.min("created_ts").alias("min_seen_ts"),
        F.max(F.coalesce("modified_ts", "created_ts")).alias("max_seen_ts"),
        F.count(F.lit(1)).alias("record_count"))
    sched = sched.select(F.lit("SCHEDULE").alias("source_table"), "reconid", "env", "min_seen_ts",
                         "max_seen_ts", "record_count")
    return merges.unionByName(runs).unionByName(sched)


SCHEDULE_COLUMNS = ("reconid", "env", "status", "triggertime", "daysofweek", "frequency",
                    "last_trigger_cob_date", "okfile", "dpp_data_load_ind", "data_merge_ind",
                    "created_ts", "modified_ts")


def schedule_lookup(schedule: DataFrame, recon: DataFrame, env: str) -> DataFrame:
    """A recon's schedule rows (reconid compared exactly); env 'ALL' means any env."""
    r = F.broadcast(recon)
    rows = schedule if env == "ALL" else schedule.filter(F.col("env") == F.lit(env))
    return rows.join(r, rows["reconid"] == r["recon"], "left_semi").select(*SCHEDULE_COLUMNS)


def busiest_recon_text(audit: DataFrame) -> DataFrame:
    """One row, ``recon``: the busiest recon id as decimal text."""
    return busiest_recon(audit).select(decimal_text("recon_id").alias("recon"))


# ------------------------------------------------------------- day health

def recon_day_health(audit: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per recon and business date across all runs: loads, failures, merges, announcements.

    ``lifecycle`` holds parsed lifecycle records (recon_id, cob_date text,
    processed_at). Both sides are aggregated before the full outer join.
    """
    a = audit.select(
        F.trim(decimal_text("recon_id")).alias("recon_key"), cob_key().alias("cob_key"),
        "comp_nm", "status", "run_id").filter(
        F.col("recon_key").isNotNull() & F.col("cob_key").isNotNull())
    pp = is_pp()
    a = a.groupBy("recon_key", "cob_key").agg(
        count_where(pp).alias("pp_rows"),
        count_where(pp & (F.upper("status") == "FAILED")).alias("pp_failed_rows"),
        F.count_distinct(F.when(pp, F.col("run_id"))).alias("pp_runs"),
        count_where((F.col("comp_nm") == "DataMerger")
                    & F.upper("status").isin(*MERGE_SUCCESS_STATUSES)).alias("merger_success_rows"))
    m = (lifecycle.select(F.trim("recon_id").alias("recon_key"), cob_key("cob_date").alias("cob_key"),
                          "processed_at")
         .filter(F.col("recon_key").isNotNull() & F.col("cob_key").isNotNull())
         .groupBy("recon_key", "cob_key").agg(
             F.count(F.lit(1)).alias("lifecycle_records"),
             F.max("processed_at").alias("last_processed_at")))
    j = a.join(m, on=["recon_key", "cob_key"], how="full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "recon_key", "cob_key",
        *[F.coalesce(c, zero).alias(c) for c in
          ("pp_rows", "pp_failed_rows", "pp_runs", "merger_success_rows", "lifecycle_records")],
        "last_processed_at")

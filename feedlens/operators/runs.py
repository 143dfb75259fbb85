"""Reports over all loader runs at once: an overview, surges, and which expected feeds arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.common import application_id, cob_key, is_pp, seconds_between, span_minutes, sum_or_zero
from feedlens.operators.ordering import previous_in_order, running_total


def all_runs_overview(audit: DataFrame) -> DataFrame:
    """Loads, recons, files, records, failures, span and longest pause of every run.

    A row without a run id belongs to the run that its message names; rows that name none form a run of their own.
    """
    loads = audit.filter(is_pp()).select(
        F.coalesce("run_id", application_id("message")).alias("run_id"), "audit_seq", "recon_id", "cob_date",
        "file_name", "record_count", "created_time", (F.upper("status") == "FAILED").alias("failed"))
    # No run has an empty id, so it can stand for none in joins.
    loads = loads.withColumn("run", F.coalesce("run_id", F.lit("")))
    failed = F.coalesce(F.col("failed"), F.lit(False))
    totals = loads.groupBy("run").agg(
        F.max("run_id").alias("run_id"), F.count(F.lit(1)).alias("load_rows"),
        F.count_distinct("recon_id").alias("recon_count"), F.count_distinct("file_name").alias("file_count"),
        sum_or_zero("record_count").alias("total_record_count"), F.min("created_time").alias("first_time"),
        F.max("created_time").alias("last_time"), F.count_if(failed).alias("failed_rows"))
    days = (loads.groupBy("run", "recon_id", "cob_date").agg(F.max(failed).alias("failed"))
            .groupBy("run").agg(F.count(F.lit(1)).alias("recon_days"), F.count_if("failed").alias("failed_recon_days")))
    pauses = previous_in_order(loads.select("run", "audit_seq", "created_time"), ["run"],
                               [("created_time", False), ("audit_seq", False)], ["created_time"],
                               bucket=F.date_trunc("minute", "created_time")).filter("_has_prev")
    seconds = seconds_between("prev_created_time", "created_time")
    longest = pauses.groupBy("run").agg(F.max_by(F.struct("prev_created_time", "created_time"), seconds).alias("gap"))
    return totals.join(days, "run").join(longest, "run", "left").select(
        "run_id", "load_rows", "recon_count", "file_count", "total_record_count", "first_time", "last_time",
        "failed_rows", "recon_days", "failed_recon_days", span_minutes("first_time", "last_time").alias("span_minutes"),
        span_minutes("gap.prev_created_time", "gap.created_time").alias("largest_gap_minutes"))


def _slot(time: str) -> Column:
    """The quarter hour that holds a time."""
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    return hour + F.make_dt_interval(mins=F.floor(F.minute(time) / 15).cast("int") * 15)


def surge_profile(audit: DataFrame, engine_runs: DataFrame) -> DataFrame:
    """Per quarter hour, the loads, and the greatest number of engine runs in progress at one instant.

    Every start counts 1 and every end -1 at its instant; the running sum over ranges of time is the number in
    progress. An instant at the beginning of each slot carries in what began earlier.
    """
    loads = audit.filter(is_pp()).groupBy(_slot("created_time").alias("slot_start")).agg(
        F.count(F.lit(1)).alias("load_rows"), F.count_distinct("file_name").alias("file_count"),
        F.count_distinct("run_id").alias("loader_runs"), sum_or_zero("record_count").alias("total_record_count"))
    valid = engine_runs.filter("endtime > starttime").select("starttime", "endtime")
    slots = loads.select("slot_start").union(valid.select(_slot("starttime"))).distinct()
    change = (valid.select(F.col("starttime").alias("t"), F.lit(1).alias("n"))
              .union(valid.select("endtime", F.lit(-1))).union(slots.select("slot_start", F.lit(0)))
              .groupBy("t").agg(F.sum("n").alias("n")))
    peaks = (running_total(change, [("t", False)], "n").groupBy(_slot("t").alias("slot_start"))
             .agg(F.max("total").alias("engine_peak")))
    zero = F.lit(0).cast("bigint")
    return slots.join(loads, "slot_start", "left").join(peaks, "slot_start").select(
        "slot_start", *[F.coalesce(c, zero).alias(c) for c in (
            "load_rows", "file_count", "loader_runs", "total_record_count", "engine_peak")])


def feed_arrivals(audit: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Per recon, business date and configured feed, whether a fitting file was loaded; and files no feed expects."""
    loads = (audit.filter(is_pp() & F.col("recon_id").isNotNull() & F.col("cob_date").isNotNull())
             .groupBy("recon_id", cob_key().alias("cob_key"), "file_name").agg(F.min("created_time").alias("t")))
    literal = F.regexp_replace("filepattern", r"([\\%_])", r"\\$1")
    patterns = feed_config.select(F.col("reconid").alias("recon_id"), "feed_id",
                                  F.replace(literal, F.lit("*"), F.lit("%")).alias("pattern")).distinct()
    # A file name is matched once, however many days it was loaded on.
    fits = (loads.select("recon_id", "file_name").distinct().join(patterns, "recon_id")
            .filter(r"file_name LIKE pattern ESCAPE '\\'").select("recon_id", "file_name", "feed_id").distinct())
    days = loads.select("recon_id", "cob_key").distinct()
    arrived = loads.join(fits, ["recon_id", "file_name"]).groupBy("recon_id", "cob_key", "feed_id").agg(
        F.count_distinct("file_name").alias("files"), F.min("t").alias("first_time"))
    expected = (days.join(patterns.select("recon_id", "feed_id").distinct(), "recon_id")
                .join(arrived, ["recon_id", "cob_key", "feed_id"], "left")
                .select("recon_id", "cob_key", "feed_id", F.coalesce("files", F.lit(0).cast("bigint")).alias("files"),
                        "first_time", F.when(F.col("files") > 0, "ARRIVED").otherwise("MISSING").alias("verdict")))
    other = (loads.filter("file_name is not null").join(fits, ["recon_id", "file_name"], "left_anti")
             .groupBy("recon_id", "cob_key").agg(F.count_distinct("file_name").alias("files"), F.min("t").alias("first_time"))
             .select("recon_id", "cob_key", F.lit(None).cast("bigint").alias("feed_id"), "files", "first_time",
                     F.lit("UNEXPECTED").alias("verdict")))
    return expected.unionByName(other)

"""What became of loads that failed, and of loads that were due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.common import count_where, decimal_text, is_pp

TRIGGER_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
DAYS = r"^(MON|TUE|WED|THU|FRI|SAT|SUN)(,(MON|TUE|WED|THU|FRI|SAT|SUN))*\z"
HOURS_TO_LOAD = 12


def failed_load_recovery(audit: DataFrame) -> DataFrame:
    """Every file with a failed load, and its first successful load after the last failure, if there is one.

    Successes are reduced to one row for each file and time before they meet the failures.
    """
    status = F.upper("status")
    loads = audit.filter(is_pp() & F.col("file_name").isNotNull())
    failed = loads.groupBy("file_name").agg(
        F.min(F.when(status == "FAILED", F.col("recon_id"))).alias("recon_id"),
        F.count(F.lit(1)).alias("load_rows"), count_where(status == "FAILED").alias("failed_rows"),
        F.max(F.when(status == "FAILED", F.col("created_time"))).alias("last_failed_time")).filter("failed_rows > 0")
    good = loads.filter(status == "SUCCESS").select("file_name", "created_time").distinct()
    recovered = (good.join(failed.select("file_name", "last_failed_time"), "file_name")
                 .filter("created_time > last_failed_time").groupBy("file_name").agg(F.min("created_time").alias("recovered_time")))
    return failed.join(recovered, "file_name", "left").select(
        "file_name", "recon_id", "load_rows", "failed_rows", "last_failed_time", "recovered_time",
        F.when(F.col("recovered_time").isNull(), "OPEN").otherwise("RECOVERED").alias("outcome"))


def missed_loads(schedule: DataFrame, audit: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every due time of the daily production loads, with the loads of the recon in the twelve hours from then.

    Loads are counted by recon and time first. Each then meets the due times of two days at most: its own and that of
    twelve hours before.
    """
    due_day = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    days = F.col("daysofweek")
    name = F.upper(F.date_format("due_day", "EEE"))
    on_day = (days == "ALL") | ((days == "MON-FRI") & (F.weekday("due_day") < 5)) | (
        days.rlike(DAYS) & F.array_contains(F.split(days, ","), name))
    due = (schedule.filter((F.col("frequency") == "DAILY") & F.col("env").isin("PROD", "ALL")
                           & (F.col("dpp_data_load_ind") == "Y") & (F.upper("status") == "ENABLED")
                           & F.col("triggertime").rlike(TRIGGER_TIME))
           .select(F.trim("reconid").alias("recon_id"), "triggertime", "daysofweek", due_day.alias("due_day"))
           .filter(on_day)
           .select("recon_id", "due_day", F.concat_ws(" ", "due_day", "triggertime").cast("timestamp_ntz").alias("due_time"))
           .distinct())
    window = F.expr(f"INTERVAL {HOURS_TO_LOAD} HOURS")
    loads = (audit.filter(is_pp() & F.col("recon_id").isNotNull()).groupBy("recon_id", "created_time")
             .agg(F.count(F.lit(1)).alias("n"))
             .select(decimal_text("recon_id").alias("recon_id"), "created_time", "n", F.explode(F.array_distinct(F.array(
                 F.to_date("created_time"), F.to_date(F.col("created_time") - window)))).alias("due_day")))
    met = (due.join(loads, ["recon_id", "due_day"])
           .filter((F.col("created_time") >= F.col("due_time")) & (F.col("created_time") < F.col("due_time") + window))
           .groupBy("recon_id", "due_time").agg(F.sum("n").alias("load_rows"), F.min("created_time").alias("first_load_time")))
    return due.join(met, ["recon_id", "due_time"], "left").select(
        "recon_id", "due_time", F.coalesce("load_rows", F.lit(0)).alias("load_rows"), "first_load_time",
        F.when(F.col("load_rows").isNull(), "MISSED").otherwise("LOADED").alias("verdict"))

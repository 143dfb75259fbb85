"""Per-run load volume kept current while audit rows arrive, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.common import application_id, is_pp, may_name_application
from feedlens.streaming.common import MergedTable


def run_volume_rows(audit: DataFrame) -> DataFrame:
    """Load rows whose message names a run, with that run's id."""
    return (audit.filter(is_pp() & may_name_application("message"))
            .withColumn("spark_application_id", application_id("message"))
            .filter(F.col("spark_application_id").isNotNull()))


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("spark_application_id").agg(
        F.sum("dpp_file_load_rows").cast("bigint").alias("dpp_file_load_rows"),
        F.sum("total_record_count").cast("bigint").alias("total_record_count"),
        F.min("first_dpp_time").alias("first_dpp_time"), F.max("last_dpp_time").alias("last_dpp_time"))


def _tables(spark, state_root: str) -> tuple[MergedTable, MergedTable]:
    """Totals per run, and the distinct (run, recon) pairs that the recon counts come from."""
    return (MergedTable(spark, f"{state_root}/totals", _sum_totals),
            MergedTable(spark, f"{state_root}/pairs", DataFrame.distinct))


def stream_run_volume(stream: DataFrame, state_root: str, checkpoint: str, name: str = "run_volume"):
    """Add each micro-batch to the totals per run.

    Counts, sums, least and greatest times combine by addition, min and max; recons are counted over distinct
    pairs. So no row is dropped or counted twice for lateness.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = run_volume_rows(batch).persist()
        try:
            if rows.isEmpty():
                return
            totals, pairs = _tables(batch.sparkSession, state_root)
            pairs.add(rows.filter(F.col("recon_id").isNotNull()).select("spark_application_id", "recon_id"), batch_id)
            totals.add(rows.select(
                "spark_application_id", F.lit(1).alias("dpp_file_load_rows"),
                F.coalesce("record_count", F.lit(0)).alias("total_record_count"),
                F.col("start_time").alias("first_dpp_time"), F.col("start_time").alias("last_dpp_time")), batch_id)
        finally:
            rows.unpersist()

    return (stream.writeStream.queryName(name).foreachBatch(fold)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_run_volume(spark, state_root: str) -> DataFrame | None:
    totals, pairs = (t.read() for t in _tables(spark, state_root))
    if totals is None:
        return None
    counts = pairs.groupBy("spark_application_id").agg(F.count(F.lit(1)).alias("distinct_recon_count"))
    j = totals.join(counts, "spark_application_id", "left")
    return j.select("spark_application_id", "dpp_file_load_rows",
                    F.coalesce("distinct_recon_count", F.lit(0)).cast("bigint").alias("distinct_recon_count"),
                    "total_record_count", "first_dpp_time", "last_dpp_time")

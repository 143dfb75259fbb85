"""Reports of all runs, stored so that one run can be read without the others.

Each publication writes a new edition of all reports and then marks it complete. Readers take the newest complete one,
so they never see half a publication, and a repeated one replaces the reports instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.readers import hadoop_path, write_text_file

FOLDER = "run"  # names a run's folder: its id behind a letter, as a folder's name can't be empty


def _editions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Number of every edition, and whether it is complete."""
    where, fs = hadoop_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
    return sorted((int(n), fs.exists(hadoop_path(spark, f"{root}/{n}/complete")[0])) for n in names if n.isdigit())


def publish(spark: SparkSession, reports: Mapping[str, DataFrame], root: str) -> None:
    """Store the reports, each with a column run_id, as the next edition under ``root``."""
    edition = f"{root}/{max((n for n, _ in _editions(spark, root)), default=0) + 1:06d}"
    for name, report in reports.items():
        (report.withColumn(FOLDER, F.concat(F.lit("r"), "run_id")).hint("rebalance", FOLDER)
         .write.partitionBy(FOLDER).parquet(f"{edition}/{name}"))
    write_text_file(spark, f"{edition}/complete", "")


def stored_report(spark: SparkSession, root: str, name: str, run: str | None = None) -> DataFrame:
    """A published report of all runs, or of one; then only this run's folder is read."""
    edition = max(n for n, complete in _editions(spark, root) if complete)
    report = spark.read.parquet(f"{root}/{edition:06d}/{name}")
    return (report if run is None else report.filter(F.col(FOLDER) == f"r{run}")).drop(FOLDER)


REPORTS = ("component_summary", "run_recons", "file_type_breakdown", "status_breakdown", "run_scorecard")


def control_totals(spark: SparkSession, audit: DataFrame, root: str, totals: Mapping[str, str]) -> DataFrame:
    """Rows and records of each stored report for every run of ``audit``, 0 where a run has none.

    ``totals`` names the column of records where it isn't total_record_count.
    """
    stored = reduce(DataFrame.union, [stored_report(spark, root, name).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(totals.get(name, "total_record_count")).alias("total_record_count"))
        .select("run_id", F.lit(name).alias("report"), "row_count", "total_record_count") for name in REPORTS])
    runs = audit.select("run_id").filter("run_id is not null").distinct()
    each = runs.select("run_id", F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"))
    return each.join(stored, ["run_id", "report"], "left").select(
        "run_id", "report", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "total_record_count")])

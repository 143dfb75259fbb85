"""Which pending files a loader run picks up, as queries on a manifest table.

A manifest holds pending items with an explicit order column (``seq``) and an
optional group (the recon id). Runs are capped: in peak mode (more pending
files than the cap) a run takes only the first files, or only the leading
whole groups that fit, so no recon's files are split across runs.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordering import running_total
from feedlens.session import materialize, ship_package

UNKNOWN_GROUP = "UNKNOWN"


def pending_files(listing: DataFrame, marker: str = "/pending/") -> DataFrame:
    """Listing rows in the pending area that no run has claimed."""
    return listing.filter(F.col("path").contains(marker) & F.col("claimed_by").isNull())


def exclude_claimed(files: DataFrame, claims: DataFrame, run_id: str, as_of, minutes: int = 60) -> DataFrame:
    """Drop files on which a run other than ``run_id`` holds a fresh claim (path, claimed_by, claimed_at).

    A claim is stale when it is older than ``minutes`` before ``as_of``; one without a time is fresh.
    """
    cut = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(minutes))
    held = claims.filter((F.col("claimed_by") != run_id) & F.coalesce(F.col("claimed_at") >= cut, F.lit(True)))
    return files.join(held.select("path").distinct(), on="path", how="left_anti").select(*files.columns)


def stale_claims(listing: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Claims held since before ``as_of`` minus ``minutes`` (strictly)."""
    cut = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(minutes))
    return (listing.filter(F.col("claimed_by").isNotNull() & (F.col("claimed_at") < cut))
            .select("seq", "path", "claimed_by", "claimed_at"))


def select_first_n(pending: DataFrame, cap: int = 60, order: str = "seq") -> DataFrame:
    """All pending files in normal mode, else the first ``cap`` in order.

    ``orderBy().limit()`` is a distributed top-k; in normal mode it returns
    everything because there are at most ``cap`` files.
    """
    n = pending.agg(F.count(F.lit(1)).alias("_n"))
    top = pending.orderBy(order).limit(cap)
    return top.crossJoin(F.broadcast(n)).select(
        "seq", "path", "file_name", (F.col("_n") > cap).alias("peak_mode"))


def group_sizes(pending: DataFrame, group_col: str = "recon_id", order: str = "seq") -> DataFrame:
    """One row per group: group_id (NULL as UNKNOWN), first_seq and group_size."""
    g = F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN_GROUP))
    return pending.groupBy(g.alias("group_id")).agg(
        F.min(order).alias("first_seq"), F.count(F.lit(1)).alias("group_size"))


def leading_groups(groups: DataFrame, cap: int) -> DataFrame:
    """The first groups in order with group_rank and running_total, enough to settle a run of ``cap`` files.

    Every group holds a file at least, so the first ``cap`` groups decide. They come from a distributed top-k; the
    window runs over these few rows only.
    """
    w = Window.orderBy("first_seq", "group_id")
    return (groups.orderBy("first_seq", "group_id").limit(cap)
            .withColumn("group_rank", F.row_number().over(w))
            .withColumn("running_total", F.sum("group_size").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def with_group(pending: DataFrame, group_col: str = "recon_id") -> DataFrame:
    return pending.withColumn("group_id", F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN_GROUP)))


def select_whole_groups(pending: DataFrame, cap: int = 30, group_col: str = "recon_id",
                        order: str = "seq") -> DataFrame:
    """Leading whole groups whose running total fits the cap; the first group always.

    Selection stops at the first group that does not fit. A join brings back the selected groups' files.
    """
    groups = group_sizes(pending, group_col, order)
    # Running totals only grow, so once a group does not fit no later group does:
    # the selection stops there without skipping ahead.
    chosen = leading_groups(groups, cap).filter((F.col("running_total") <= cap) | (F.col("group_rank") == 1))
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0)).alias("_total"))
    return (with_group(pending, group_col).join(chosen.drop("first_seq"), "group_id").crossJoin(F.broadcast(total))
            .select("seq", "path", "file_name", "group_id", F.col("group_rank").cast("int").alias("group_rank"),
                    (F.col("_total") > cap).alias("peak_mode"), F.col("group_size").alias("_group_size")))


def group_decisions(pending: DataFrame, cap: int = 30, group_col: str = "recon_id", order: str = "seq") -> DataFrame:
    """Every pending file with its group's rank, size and running total, and whether the next run takes it."""
    # Ranks are positions over ranges of groups; running totals add up the ranges before.
    ranked = running_total(group_sizes(pending, group_col, order), [("first_seq", False), ("group_id", False)],
                           "group_size")
    return with_group(pending, group_col).join(ranked.drop("first_seq"), "group_id").select(
        "seq", "path", "group_id", F.col("position").cast("int").alias("group_rank"),
        F.col("group_size").alias("group_files"), F.col("total").alias("running_total"),
        ((F.col("total") <= cap) | (F.col("position") == 1)).alias("selected"))


def pickup_summary(pending: DataFrame, selected: DataFrame, cap: int = 30) -> DataFrame:
    """One row: peak flag, pending/selected/remaining counts, selected groups, oversized flag.

    ``selected`` is the output of ``select_whole_groups``; its group list is
    bounded by the cap (or one oversized group), so collecting it is safe.
    """
    p = pending.agg(F.count(F.lit(1)).alias("pending_count"))
    s = selected.agg(
        F.count(F.lit(1)).alias("selected_count"),
        F.sort_array(F.collect_set("group_id")).alias("selected_group_ids"),
        F.max(F.when(F.col("group_rank") == 1, F.col("_group_size"))).alias("_first_size"))
    j = p.crossJoin(s)
    return j.select(
        (F.col("pending_count") > cap).alias("peak_mode"), "pending_count", "selected_count",
        (F.col("pending_count") - F.col("selected_count")).alias("remaining_count"),
        F.coalesce("selected_group_ids", F.array().cast("array<string>")).alias("selected_group_ids"),
        F.size(F.coalesce("selected_group_ids", F.array())).cast("bigint").alias("selected_group_count"),
        F.coalesce(F.col("_first_size") > cap, F.lit(False)).alias("oversized_first_group"))


def claim_files(selected: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
    """Claim rows (path, claimed_by, claimed_at) for the selected files."""
    return selected.select("path", F.lit(run_id).alias("claimed_by"),
                           F.lit(now).cast("timestamp_ntz").alias("claimed_at"))


def _fill(sizes: list[int], cap: int, fill: int) -> tuple[int, list[int]]:
    """Put groups into rounds in order, the first into a round that holds ``fill`` files so far.

    Returns the files in the last round and, for each group, how many rounds were begun. ``fill`` is at most
    ``cap`` + 1, which stands for a round that takes no more.
    """
    begun, rounds = 0, []
    for size in sizes:
        if fill + size > cap:
            begun, fill = begun + 1, 0
        fill = min(fill + size, cap + 1)
        rounds.append(begun)
    return fill, rounds


def drain_pending_rounds(pending: DataFrame, cap: int = 30, group_col: str = "recon_id",
                         order: str = "seq") -> DataFrame:
    """Replay pickup runs until nothing is pending: the round in which each file is taken.

    Groups leave whole, so their order by first seq never changes between rounds, and each round is the next run of
    groups whose sizes fit the cap (an oversized group alone). Where a round ends depends on the one before, but only
    through the number of files in it. So each range of groups reports how it would leave off for every number that
    it could begin with. These few rows, one for each range, are chained on the driver; then each range numbers its
    groups. ``peak_mode`` says whether more than ``cap`` files were pending when the round began.
    """
    spark = pending.sparkSession
    ship_package(spark)
    groups = running_total(group_sizes(pending, group_col, order), [("first_seq", False), ("group_id", False)],
                           "group_size")
    groups = materialize(groups.withColumnRenamed("_range", "part"), "groups")

    def outcomes(pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = pdf.sort_values("position")["group_size"].tolist()
        ends = [_fill(sizes, cap, fill) for fill in range(cap + 2)]
        return pd.DataFrame({"part": [pdf["part"].iloc[0]], "fills": [[f for f, _ in ends]],
                             "rounds": [[r[-1] for _, r in ends]], "files": [sum(sizes)]})

    chain, fill, rounds, total = {}, cap + 1, 0, 0
    for row in sorted(groups.groupBy("part").applyInPandas(outcomes, "part int, fills array<int>, rounds array<int>, files long")
                      .collect(), key=lambda r: r["part"]):
        chain[row["part"]] = (fill, rounds)
        fill, rounds, total = row["fills"][fill], rounds + row["rounds"][fill], total + row["files"]

    def number(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        fill, before = chain[pdf["part"].iloc[0]]
        return pd.DataFrame({"group_id": pdf["group_id"], "ahead": pdf["total"] - pdf["group_size"],
                             "pickup_round": [before + r for r in _fill(pdf["group_size"].tolist(), cap, fill)[1]]})

    numbered = groups.groupBy("part").applyInPandas(number, "group_id string, ahead long, pickup_round int")
    numbered = materialize(numbered, "rounds")
    peak = numbered.groupBy("pickup_round").agg((F.lit(total) - F.min("ahead") > cap).alias("peak_mode"))
    return with_group(pending, group_col).join(numbered.join(peak, "pickup_round"), "group_id").select(
        "seq", "path", "group_id", "pickup_round", "peak_mode")


# --------------------------------------------------------- business dates

DATE_IN_NAME = r"(20\d{2})[-_.]?(\d{2})[-_.]?(\d{2})"


def business_date(name: str = "file_name"):
    """Latest real calendar date written in the name as 20yy mm dd, separators optional."""
    found = F.regexp_extract_all(F.col(name), F.lit(DATE_IN_NAME), F.lit(0))
    dates = F.transform(found, lambda x: F.try_to_date(F.regexp_replace(x, "[-_.]", ""), "yyyyMMdd"))
    return F.array_max(F.array_compact(dates))


def with_business_date(listing: DataFrame) -> DataFrame:
    named = listing.filter(F.col("file_name").isNotNull() & (F.col("file_name") != ""))
    return named.select("seq", "file_name", business_date("file_name").alias("business_date"))


def partition_date(path: str = "path"):
    """Date of the year=/month=/day= folders of a path, NULL when absent or impossible."""
    p = F.col(path)
    y = F.regexp_extract(p, r"/year=(\d{4})/", 1)
    m = F.regexp_extract(p, r"/month=(\d{1,2})/", 1)
    d = F.regexp_extract(p, r"/day=(\d{1,2})/", 1)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when((y != "") & (m != "") & (d != ""), F.try_to_date(text, "yyyy-MM-dd"))


def latest_business_files(listing: DataFrame, start, lookback_days: int = 90,
                          marker: str = "/archive/year=") -> DataFrame:
    """Within the newest day partition in [start - lookback, start] holding a valid file,
    the files with the greatest business date.

    A valid file has a business date in its name. Both maxima are one-row
    aggregates joined back as broadcasts.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    lo = start - dt.timedelta(days=lookback_days)
    files = (listing.filter(F.col("path").contains(marker))
             .select("path", "file_name", partition_date("path").alias("partition_date"),
                     business_date("file_name").alias("business_date"))
             .filter(F.col("business_date").isNotNull() & F.col("partition_date").isNotNull()
                     & F.col("partition_date").between(F.lit(lo), F.lit(start))))
    newest = files.agg(F.max("partition_date").alias("_p"))
    in_part = files.join(F.broadcast(newest), F.col("partition_date") == F.col("_p")).drop("_p")
    best = in_part.agg(F.max("business_date").alias("_b"))
    return in_part.join(F.broadcast(best), F.col("business_date") == F.col("_b")).drop("_b")

"""Reconciliation of the LEFT and RIGHT feeds of each recon.

Rows match one-to-one on a composite key (the tolerance column excluded from
it); within a key, each side's rows are sorted by (amount NULL last, row id)
and paired by position. A pair is a MATCH when the amounts are within the
tolerance, else a TOLERANCE_BREAK; unpaired rows are LEFT_ONLY or RIGHT_ONLY.
Rows with a NULL key part never pair. The pairing is deterministic; it does
not search for the assignment with the most matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordering import position_in_order

KEY = ("account", "trade_date")
RANGE_TOLERANCES = 4  # width of the ranges in which amounts are compared, in spans of the tolerance


def _valid_key(keys: Sequence[str]):
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return ok


def reconcile(feed: DataFrame, keys: Sequence[str] = KEY, amount: str = "amount",
              tolerance: float | Decimal = Decimal("0.05"), group: str = "recon_id",
              side: str = "side", row_id: str = "row_id") -> DataFrame:
    """Every input row once: as half of a pair or unpaired, with its outcome."""
    keys = [group, *keys]
    valid = _valid_key(keys)
    rows = feed.filter(valid)
    # Positions within a key are computed so that a key holding many rows is split
    # over many tasks (see ``position_in_order``).
    left = position_in_order(
        rows.filter(F.col(side) == "LEFT")
        .select(*keys, F.col(row_id).alias("left_row_id"), F.col(amount).alias("left_amount")),
        keys, [("left_amount", True), ("left_row_id", False)])
    right = position_in_order(
        rows.filter(F.col(side) == "RIGHT")
        .select(*keys, F.col(row_id).alias("right_row_id"), F.col(amount).alias("right_amount")),
        keys, [("right_amount", True), ("right_row_id", False)])
    paired = left.join(right, on=[*keys, "_pos"], how="full")
    tol = F.lit(Decimal(str(tolerance)))
    outcome = (F.when(F.col("right_row_id").isNull(), "LEFT_ONLY")
               .when(F.col("left_row_id").isNull(), "RIGHT_ONLY")
               .when(F.abs(F.col("left_amount") - F.col("right_amount")) <= tol, "MATCH")
               .otherwise("TOLERANCE_BREAK"))
    out = paired.select("left_row_id", "right_row_id", *keys, "left_amount", "right_amount",
                        outcome.alias("outcome"))
    invalid = feed.filter(~valid)
    lonely = invalid.select(
        F.when(F.col(side) == "LEFT", F.col(row_id)).alias("left_row_id"),
        F.when(F.col(side) == "RIGHT", F.col(row_id)).alias("right_row_id"),
        *keys,
        F.when(F.col(side) == "LEFT", F.col(amount)).alias("left_amount"),
        F.when(F.col(side) == "RIGHT", F.col(amount)).alias("right_amount"),
        F.when(F.col(side) == "LEFT", "LEFT_ONLY").otherwise("RIGHT_ONLY").alias("outcome"))
    return out.unionByName(lonely)


def break_causes(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Why each row of ``feed`` found no partner in ``outcomes``, the result of ``reconcile``.

    INVALID_KEY: a part of the key is NULL. SURPLUS: the other side has the key, but fewer rows of it. OTHER_DATE: the
    other side has the amount for the account on another date, of which the nearest is given. Else MISSING.
    """
    alone = outcomes.filter(F.col("outcome").isin("LEFT_ONLY", "RIGHT_ONLY")).select(
        F.coalesce("left_row_id", "right_row_id").alias("row_id"), "recon_id", "account", "trade_date",
        F.coalesce("left_amount", "right_amount").alias("amount"),
        F.when(F.col("outcome") == "LEFT_ONLY", "LEFT").otherwise("RIGHT").alias("side"))
    sides = feed.filter(F.col("side").isin("LEFT", "RIGHT") & F.col("trade_date").isNotNull()).select(
        F.when(F.col("side") == "LEFT", "RIGHT").otherwise("LEFT").alias("side"), "recon_id", "account", "trade_date", "amount")
    same_key = sides.select("side", "recon_id", "account", "trade_date").distinct().withColumn("same_key", F.lit(True))
    # One row for each amount, with its distinct dates.
    dates = (sides.filter("amount is not null").groupBy("side", "recon_id", "account", "amount")
             .agg(F.collect_set("trade_date").alias("dates")))
    day = F.col("trade_date")
    nearest = F.array_min(F.transform(F.array_remove("dates", day), lambda d: F.struct(
        F.abs(F.date_diff(d, day)).alias("days"), d.alias("date"))))["date"]
    cause = (F.when(F.col("account").isNull() | day.isNull(), "INVALID_KEY").when(F.col("same_key"), "SURPLUS")
             .when(nearest.isNotNull(), "OTHER_DATE").otherwise("MISSING"))
    return (alone.join(same_key, ["side", "recon_id", "account", "trade_date"], "left")
            .join(dates, ["side", "recon_id", "account", "amount"], "left")
            .withColumn("cause", cause)
            .select("row_id", "recon_id", "side", "cause",
                    F.when(F.col("cause") == "OTHER_DATE", nearest).alias("other_date")))


AGGREGATED = "sum(amount) by account,trade_date"


def reconcile_totals(feed: DataFrame, feed_config: DataFrame, feed_rules: DataFrame,
                     tolerance: Decimal = Decimal("0.05")) -> DataFrame:
    """Totals per account and trade date of both sides, for the recons with a feed configured for aggregation."""
    summed = feed_rules.filter((F.col("rule_kind") == "FILTER") & (F.col("aggregationinfo") == AGGREGATED))
    recons = (feed_config.filter(F.col("side").isin("LEFT", "RIGHT")).join(summed.select("feed_id"), "feed_id", "left_semi")
              .select(F.col("reconid").alias("recon_id")))
    rows = feed.filter(_valid_key(KEY) & F.col("side").isin("LEFT", "RIGHT")).join(recons, "recon_id", "left_semi")
    money = "decimal(28,2)"

    def of(side: str, value: Column) -> Column:
        return F.when(F.col("side") == side, value)

    totals = rows.groupBy("recon_id", *KEY).agg(
        *[F.count(of(s, F.lit(1))).alias(f"{s.lower()}_rows") for s in ("LEFT", "RIGHT")],
        *[F.coalesce(F.sum(of(s, F.col("amount"))), F.lit(0)).cast(money).alias(f"{s.lower()}_total")
          for s in ("LEFT", "RIGHT")])
    difference = (F.col("left_total") - F.col("right_total")).cast(money)
    outcome = (F.when(F.col("right_rows") == 0, "LEFT_ONLY").when(F.col("left_rows") == 0, "RIGHT_ONLY")
               .when(F.abs(difference) <= F.lit(tolerance), "MATCH").otherwise("BREAK"))
    return totals.select("*", difference.alias("difference"), outcome.alias("outcome"))


def match_funnel(feed: DataFrame, keys: Sequence[str] = KEY, amount: str = "amount",
                 tolerance: Decimal = Decimal("0.05"), scale: int = 2, group: str = "recon_id",
                 side: str = "side") -> DataFrame:
    """Per recon: side counts, key and excluded columns, candidate and in-tolerance pairs.

    Pairs are counted, never formed: candidate pairs are the sum over keys of
    left count times right count. For in-tolerance pairs, rows are first counted
    per (key, amount), in whole units of the scale. Amounts are then compared
    within ranges a few times as wide as the tolerance, so that a key with many
    amounts is spread over many tasks. A right amount r joins the ranges of
    r - t and r + t, mostly the same one.
    """
    keys = list(keys)
    gk = [group, *keys]
    sides = feed.groupBy(group).agg(
        F.count_if(F.col(side) == "LEFT").cast("bigint").alias("left_rows"),
        F.count_if(F.col(side) == "RIGHT").cast("bigint").alias("right_rows"))
    rows = feed.filter(_valid_key(keys))
    per_key = rows.groupBy(*gk).agg(
        F.count_if(F.col(side) == "LEFT").alias("_l"), F.count_if(F.col(side) == "RIGHT").alias("_r"))
    cand = per_key.groupBy(group).agg(F.sum(F.col("_l") * F.col("_r")).cast("bigint").alias("candidate_pairs"))
    units = int((Decimal(str(tolerance)) * (10 ** scale)).to_integral_value())
    cents = (F.col(amount) * (10 ** scale)).cast("bigint")
    width = RANGE_TOLERANCES * (2 * units + 1)

    def range_of(c: Column) -> Column:
        return c - F.pmod(c, F.lit(width))

    valued = rows.filter(F.col(amount).isNotNull())
    lc = (valued.filter(F.col(side) == "LEFT").groupBy(*gk, cents.alias("_lc")).agg(F.count(F.lit(1)).alias("_nl"))
          .withColumn("_range", range_of(F.col("_lc"))))
    ends = F.array(range_of(F.col("_rc") - units), range_of(F.col("_rc") + units))
    rc = (valued.filter(F.col(side) == "RIGHT").groupBy(*gk, cents.alias("_rc")).agg(F.count(F.lit(1)).alias("_nr"))
          .withColumn("_range", F.explode(F.array_distinct(ends))))
    near = F.abs(F.col("_lc") - F.col("_rc")) <= units
    tol = lc.join(rc, on=[*gk, "_range"]).filter(near).groupBy(group).agg(
        F.sum(F.col("_nl") * F.col("_nr")).cast("bigint").alias("tolerance_pairs"))
    zero = F.lit(0).cast("bigint")
    return (sides.join(cand, group, "left").join(tol, group, "left").select(
        group, "left_rows", "right_rows", F.lit(",".join(keys)).alias("key_columns"),
        F.lit(amount).alias("excluded_columns"),
        F.coalesce("candidate_pairs", zero).alias("candidate_pairs"),
        F.coalesce("tolerance_pairs", zero).alias("tolerance_pairs")))


def sample_keys(feed: DataFrame, n: int = 10, group: str = "recon_id", side: str = "side") -> DataFrame:
    """The first ``n`` distinct composite keys per (recon, side), by account then date.

    ``row_number() <= n`` lets Spark keep only the top rows per group before
    the shuffle (a group limit), so a large recon does not move all its keys.
    """
    keyed = (feed.filter(F.col("account").isNotNull() & F.col("trade_date").isNotNull())
             .select(group, side, "account", "trade_date").distinct())
    w = Window.partitionBy(group, side).orderBy("account", "trade_date")
    top = keyed.withColumn("key_rank", F.row_number().over(w)).filter(F.col("key_rank") <= n)
    return top.select(group, side, F.col("key_rank").cast("int").alias("key_rank"),
                      F.concat_ws("|", F.col("account").cast("string"),
                                  F.date_format("trade_date", "yyyy-MM-dd")).alias("composite_key"))


def feed_prechecks(feed: DataFrame, keys: Sequence[str] = KEY, amount: str = "amount",
                   group: str = "recon_id", side: str = "side") -> DataFrame:
    """Per recon: row counts, invalid keys, duplicated keys and missing amounts per side."""
    keys = list(keys)
    valid = _valid_key(keys)
    base = feed.groupBy(group).agg(
        *[F.count_if(F.col(side) == s).cast("bigint").alias(f"{p}_rows") for p, s in (("left", "LEFT"), ("right", "RIGHT"))],
        *[F.count_if((F.col(side) == s) & ~valid).cast("bigint").alias(f"{p}_invalid_keys")
          for p, s in (("left", "LEFT"), ("right", "RIGHT"))],
        *[F.count_if((F.col(side) == s) & F.col(amount).isNull()).cast("bigint").alias(f"{p}_null_amounts")
          for p, s in (("left", "LEFT"), ("right", "RIGHT"))])
    dup = (feed.filter(valid & F.col(side).isin("LEFT", "RIGHT")).groupBy(group, side, *keys).count()
           .filter(F.col("count") > 1).groupBy(group).agg(
               F.count_if(F.col(side) == "LEFT").cast("bigint").alias("left_duplicate_keys"),
               F.count_if(F.col(side) == "RIGHT").cast("bigint").alias("right_duplicate_keys")))
    zero = F.lit(0).cast("bigint")
    j = base.join(dup, group, "left")
    return j.select(group, "left_rows", "right_rows",
                    (F.col("left_rows") - F.col("right_rows")).alias("row_count_gap"),
                    "left_invalid_keys", "right_invalid_keys",
                    F.coalesce("left_duplicate_keys", zero).alias("left_duplicate_keys"),
                    F.coalesce("right_duplicate_keys", zero).alias("right_duplicate_keys"),
                    "left_null_amounts", "right_null_amounts")


FEED_COLUMNS = ("row_id", "recon_id", "side", *KEY, "amount")


def missing_columns(feed: DataFrame, needed: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """The columns that reconciliation needs and the feed lacks (metadata only)."""
    return feed.sparkSession.createDataFrame([(c,) for c in needed if c not in feed.columns], "column string")

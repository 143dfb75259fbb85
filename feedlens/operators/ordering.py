"""Previous-row lookup over a total order, without sending a whole partition key
to one task.

``previous_in_order`` gives every row the values of the row before it in an
order within ``partition_cols``. A plain ``lag`` over ``Window.partitionBy``
puts each partition key (for example one run) into a single task. Here the
window is keyed by the partition columns *and* a coarse bucket of the leading
order column (such as a minute of time), so a large key is spread over many
tasks. The first row of each bucket takes its predecessor from the last row of
the previous non-empty bucket, found with a small per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize


def order_key(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct that sorts like the order; (name, nulls_last) per column, ascending."""
    fields = []
    for i, (name, nulls_last) in enumerate(order):
        if nulls_last:
            fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields)


def _sort_exprs(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(n).asc_nulls_last() if nl else F.col(n).asc_nulls_first() for n, nl in order]


def previous_in_order(df: DataFrame, partition_cols: Sequence[str],
                      order: Sequence[tuple[str, bool]], carry: Sequence[str],
                      bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each carried column, the value in the previous row.

    ``bucket`` must be non-decreasing along the order (for example the minute of
    the leading time column). Adds ``_has_prev`` (false for the first row).
    """
    part = list(partition_cols)
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part, "_bucket").orderBy(*_sort_exprs(order))
    out = df.withColumn("_pos", F.row_number().over(w))
    for c in carry:
        out = out.withColumn(prefix + c, F.lag(c).over(w))

    tails = (df.groupBy(*part, "_bucket")
             .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), order_key(order)).alias("_tail")))
    wb = Window.partitionBy(*part).orderBy("_bucket")
    tails = tails.select(*part, "_bucket", F.lag("_tail").over(wb).alias("_prev_tail"))
    joined = out.join(tails, on=[*part, "_bucket"], how="left")
    first = F.col("_pos") == 1
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(first, F.col("_prev_tail")[c]).otherwise(F.col(prefix + c)))
    has_prev = F.when(first, F.col("_prev_tail").isNotNull()).otherwise(F.lit(True))
    return joined.withColumn("_has_prev", has_prev).drop("_bucket", "_pos", "_prev_tail")


def position_in_order(df: DataFrame, partition_cols: Sequence[str],
                      order: Sequence[tuple[str, bool]], name: str = "_pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_cols`` along
    ``order`` (which should end in a unique column so positions are deterministic).

    ``row_number()`` over ``Window.partitionBy`` sorts each key in one task. Here the
    rows are range-partitioned on (partition columns, order), so the range bounds
    cut a large key into many tasks; rows are numbered within (key, task), and each
    task's offset within its key is the count of the key's rows in earlier tasks,
    from a small per-(key, task) aggregate that has at most one row per task.
    """
    part = list(partition_cols)
    ranged = (df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in part],
                                    *_sort_exprs(order))
              .withColumn("_task", F.spark_partition_id()))
    w = Window.partitionBy(*part, "_task").orderBy(*_sort_exprs(order))
    # Task ids are only good within one run of the shuffle, so both branches below read one written copy.
    numbered = materialize(ranged.withColumn("_rn", F.row_number().over(w)), "numbered")
    counts = numbered.groupBy(*part, "_task").agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*part).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_task", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in part], "_task", "_off")
    cond = [numbered[c].eqNullSafe(offsets[f"_o_{c}"]) for c in part]
    joined = numbered.join(offsets, on=[*cond, numbered["_task"] == offsets["_task"]], how="inner")
    return joined.select(*[numbered[c] for c in df.columns],
                         (F.col("_off") + F.col("_rn")).cast("int").alias(name))


def running_total(df: DataFrame, order: Sequence[tuple[str, bool]], amount: str) -> DataFrame:
    """Add ``position`` (1-based) and ``total`` (the sum of ``amount`` up to and including the row) along ``order``.

    The rows are cut into ranges of the order, numbered ``_range``. Each task counts and sums its own range, and a
    table of one row for each range tells what lies before it. So no task holds all rows.
    """
    ranged = df.repartitionByRange(*_sort_exprs(order)).withColumn("_range", F.spark_partition_id())
    w = Window.partitionBy("_range").orderBy(*_sort_exprs(order)).rowsBetween(Window.unboundedPreceding, 0)
    own = materialize(ranged.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_sum", F.sum(amount).over(w)), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = own.groupBy("_range").agg(F.max("_n").alias("_rows"), F.sum(amount).alias("_all")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_all"))
    return own.join(ahead, "_range").select(*df.columns, "_range", (F.col("_n") + F.col("_rows")).alias("position"),
                                            (F.col("_sum") + F.col("_all")).alias("total"))

"""The smallest keys of every feed, found without candidates.

Two rows that agree in some columns rule out every key within these columns. So a key must hold a column of each
*difference*: the columns in which some two rows differ. The smallest sets that meet all differences known so far are
tried on all rows. Each failure shows two rows that agree in the set, and thereby a new difference, which rules out many
other sets too. Once the smallest sets all pass, they are the smallest keys, and no other is as small.

So only few of all combinations of columns are ever counted. Large feeds are first searched on a part of their rows:
a difference found there holds for the whole feed as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from feedlens.session import materialize, ship_package

COLUMN_SETS = ArrayType(ArrayType(IntegerType()))
TRIED_AT_ONCE = 16  # sets of one feed that are counted in one pass over its rows
EXAMPLES = 4        # pairs of rows taken from each set that fails
FIRST_ROWS = 2000   # about so many rows of a larger feed are searched before all


def smallest_covers(differences: Sequence[Sequence[int]]) -> list[list[int]]:
    """All sets of the fewest columns that share one with every difference; none if a difference is empty."""
    sets = sorted({frozenset(d) for d in differences}, key=len)
    sets = [s for i, s in enumerate(sets) if not any(smaller <= s for smaller in sets[:i])]
    if not sets or not sets[0]:
        return []
    found: set[frozenset[int]] = set()
    seen: set[frozenset[int]] = set()

    def grow(chosen: frozenset[int], left: int) -> None:
        unmet = next((s for s in sets if not s & chosen), None)
        if unmet is None:
            found.add(chosen)
        elif left:
            for column in unmet:
                if (more := chosen | {column}) not in seen:
                    seen.add(more)
                    grow(more, left - 1)

    size = 0
    while not found:
        size += 1
        seen.clear()
        grow(frozenset(), size)
    return sorted(sorted(s) for s in found)


@F.udf(COLUMN_SETS)
def _untried(differences, passed):
    """The next sets to count: first all complete columns, which fail if two rows agree in all, then the smallest sets."""
    if not passed:
        return [max(differences, key=len)] if all(differences) else []
    done = {tuple(p) for p in passed}
    return [s for s in smallest_covers(differences) if tuple(s) not in done][:TRIED_AT_ONCE]


@F.udf(COLUMN_SETS)
def _smallest(differences, passed):
    return smallest_covers(differences) if passed else []


def _search(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """``feeds`` with every difference needed, and every set that passed on ``rows``."""
    while True:
        tries = materialize(feeds.select("feed", "complete", F.explode(_untried("differences", "passed")).alias("tried")), "tries")
        if tries.isEmpty():
            return feeds
        values = F.transform("tried", lambda i: F.get("fields", i))
        twins = (rows.join(tries, "feed").groupBy("feed", "tried", values.alias("key"))
                 .agg(F.min("row").alias("a"), F.max("row").alias("b")).filter("a < b"))
        pick = [F.min_by(F.array("a", "b"), F.xxhash64("a", "b", F.lit(i))) for i in range(EXAMPLES)]
        failed = materialize(twins.groupBy("feed", "tried").agg(F.array_distinct(F.array(*pick)).alias("pairs")), "twins")
        pairs = failed.select("feed", F.explode("pairs").alias("pair")).distinct()
        both = (pairs.select("feed", "pair", F.explode("pair").alias("row")).join(rows, ["feed", "row"])
                .groupBy("feed", "pair").agg(F.min_by("fields", "row").alias("x"), F.max_by("fields", "row").alias("y")))
        differ = F.filter("complete", lambda i: F.get("x", i) != F.get("y", i))
        found = (both.join(feeds.select("feed", "complete"), "feed").groupBy("feed")
                 .agg(F.collect_set(differ).alias("new")))
        good = tries.join(failed, ["feed", "tried"], "left_anti").groupBy("feed").agg(F.collect_set("tried").alias("good"))
        none = F.array().cast(COLUMN_SETS)
        feeds = materialize(feeds.join(found, "feed", "left").join(good, "feed", "left").select(
            "feed", "rows", "complete", F.array_union("differences", F.coalesce("new", none)).alias("differences"),
            F.array_union("passed", F.coalesce("good", none)).alias("passed")), "feeds")


def discover_keys(df: DataFrame, feed: Sequence[str], fields: str = "fields") -> DataFrame:
    """Per feed all keys of the fewest columns: the feed's columns, key_columns, key_size and feed_rows.

    ``fields`` holds a row's values by position; they are named col1, col2 and so on. A row that is too short, or NULL,
    has NULL in the rest. A key has no NULL and tells all rows of its feed apart. A feed without any has one row with
    NULL key_columns and key_size 0.
    """
    ship_package(df.sparkSession)
    rows = materialize(df.select(F.struct(*feed).alias("feed"), F.monotonically_increasing_id().alias("row"),
                                 F.col(fields).alias("fields")), "feed-rows")
    counts = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
    filled = (rows.select("feed", F.posexplode("fields").alias("at", "value")).filter("value is not null")
              .groupBy("feed", "at").agg(F.count(F.lit(1)).alias("n")))
    complete = (filled.join(counts, "feed").filter("n = rows").groupBy("feed")
                .agg(F.sort_array(F.collect_list("at")).alias("complete")))
    none = F.array().cast(COLUMN_SETS)
    feeds = materialize(counts.join(complete, "feed", "left").select(
        "feed", "rows", F.coalesce("complete", F.array().cast("array<int>")).alias("complete"))
        .select("*", F.array("complete").alias("differences"), none.alias("passed")), "feeds")

    large = feeds.filter(F.col("rows") > FIRST_ROWS)
    if not large.isEmpty():
        part = rows.join(large.select("feed", "rows"), "feed").filter(
            F.pmod(F.xxhash64("row"), F.ceil(F.col("rows") / FIRST_ROWS)) == 0).drop("rows")
        known = _search(materialize(part, "first-rows"), large).withColumn("passed", none)
        feeds = materialize(feeds.filter(F.col("rows") <= FIRST_ROWS).unionByName(known), "feeds")

    keys = _search(rows, feeds).select("feed", "rows", F.explode_outer(_smallest("differences", "passed")).alias("key"))
    names = F.array_join(F.transform("key", lambda i: F.concat(F.lit("col"), (i + 1).cast("string"))), ",")
    return keys.select(*[F.col("feed")[c].alias(c) for c in feed], names.alias("key_columns"),
                       F.coalesce(F.size("key"), F.lit(0)).alias("key_size"), F.col("rows").alias("feed_rows"))

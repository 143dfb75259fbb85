"""Key quality of delivered rows: validation, valid/invalid split, key discovery,
latest-row selection and type conformance.

All operators are single aggregates or projections; none needs more than one
shuffle on its grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_key(c: str) -> Column:
    """NULL or empty text; whitespace-only or padded values are present."""
    return F.col(c).isNull() | (F.col(c).cast("string") == "")


def validate_keys(df: DataFrame, keys: Sequence[str], batch_col: str = "batch_no") -> DataFrame:
    """Per batch: rows, rows missing any key, and whether the batch passes (none missing)."""
    miss = F.lit(False)
    for k in keys:
        miss = miss | missing_key(k)
    return df.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(miss).cast("bigint").alias("missing_keys")
    ).withColumn("passed", F.col("missing_keys") == 0)


def key_problems(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row count of missing values per key (the batch-level form of ``validate_keys``)."""
    return df.agg(*[F.count_if(missing_key(k)).cast("bigint").alias(k) for k in keys])


def split_valid_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row with ``is_valid``: false when a key is NULL or empty text."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & ~missing_key(k)
    return df.withColumn("is_valid", ok)


def find_unique_keys(df: DataFrame, candidates: Sequence[Sequence[str]],
                     group_col: str = "source_file") -> DataFrame:
    """Per group and candidate key: complete (no NULL part) and unique within the group.

    Text compares exactly; empty text is a value. One aggregate per group with
    a distinct count per candidate.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, cand in enumerate(candidates):
        nulls = F.lit(False)
        for c in cand:
            nulls = nulls | F.col(c).isNull()
        aggs += [F.count_if(nulls).alias(f"_n{i}"),
                 F.count_distinct(F.struct(*[F.col(c) for c in cand])).alias(f"_d{i}")]
    agg = df.groupBy(group_col).agg(*aggs)
    rows = [F.struct(F.lit(",".join(cand)).alias("candidate"),
                     ((F.col(f"_n{i}") == 0) & (F.col(f"_d{i}") == F.col("_rows"))).alias("is_key"))
            for i, cand in enumerate(candidates)]
    return agg.select(group_col, F.explode(F.array(*rows)).alias("r")).select(
        group_col, "r.candidate", "r.is_key")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys form their own group): the greatest by ``order``.

    ``order`` columns compare left to right, NULL lowest; all remaining
    columns break the last ties so the pick is deterministic. One hash
    aggregate with partial aggregation, no sort of the whole group.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    rank = F.struct(*[F.col(c) for c in [*order, *rest]])
    value = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*key).agg(F.max_by(value, rank).alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) for c in df.columns])


ENTITY_ORDER = ("batch_no", "event_time", "entity_name", "entity_code", "as_of_date", "source_file")


def dedupe_by_key(df: DataFrame, key: Sequence[str] = ("entity_id",),
                  order: Sequence[str] = ENTITY_ORDER) -> DataFrame:
    """Latest delivered row per key."""
    order = [c for c in order if c in df.columns]
    return latest_per_key(df, list(key), order)


DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"


def to_date_strict(c: str | Column) -> Column:
    """yyyy-MM-dd naming a real date, else NULL (spaces trimmed)."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def to_timestamp_strict(c: str | Column) -> Column:
    """yyyy-MM-dd[T ]HH:mm:ss[.f{1,6}][Z] naming a real time, taken as written, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    return F.when(t.rlike(TIMESTAMP_TEXT), body.try_cast("timestamp_ntz"))


_CONVERTERS = {"date": to_date_strict, "timestamp": to_timestamp_strict,
               "timestamp_ntz": to_timestamp_strict}


def conform_types(df: DataFrame, target: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Cast text columns to ``target`` types; ``failed_columns`` names, in target order,
    each column whose input was non-NULL but did not convert.

    Dates and timestamps use the strict forms above; other types use ``try_cast``
    of the trimmed text.
    """
    converted, failed = {}, []
    for name, typ in target.items():
        conv = _CONVERTERS.get(typ)
        value = conv(name) if conv else F.trim(F.col(name)).try_cast(typ)
        converted[name] = value
        failed.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)))
    return df.select(*keep, *[v.alias(n) for n, v in converted.items()],
                     F.array_compact(F.array(*failed)).alias("failed_columns"))


def void_columns(df: DataFrame) -> list[str]:
    """The columns without a single value, from one aggregate over all rows.

    Readers that infer types give such a column a type all the same (text, mostly), so its type does not tell.
    """
    if not df.columns:
        return []
    found = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if found[i] == 0]


def fix_void_columns(df: DataFrame, target_schema=None, void: Sequence[str] | None = None) -> DataFrame:
    """Give the columns without values the target's type, or text when the target has no such column.

    ``void`` names them, when the caller has them already.
    """
    target = {f.name: f.dataType for f in target_schema.fields} if target_schema else {}
    void = void_columns(df) if void is None else void
    return df.select(*[F.lit(None).cast(target.get(c, "string")).alias(c) if c in void else F.col(f"`{c}`")
                       for c in df.columns])

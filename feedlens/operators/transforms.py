"""Per-row feed transforms: configured derived columns, tolerant number parsing and
character stripping. All are built-in expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Optional sign, digits with an optional fraction (one side may be empty), optional exponent.
DOUBLE_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Optional sign and digits only.
LONG_TEXT = r"^[+-]?\d+\z"


def parse_double(c: str | Column) -> Column:
    """The text (or number) as a double; spaces around it are ignored; else NULL."""
    t = F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """The text as a 64-bit integer; a fraction, exponent or overflow gives NULL."""
    t = F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.when(t.rlike(LONG_TEXT), t.try_cast("bigint"))


def parse_float_int(df: DataFrame, column: str, key: Sequence[str] = ("row_id",), prefix: str = "amount") -> DataFrame:
    """The text as a 32-bit float, infinite beyond the range, and as a 32-bit integer."""
    t = F.trim(F.col(column).cast("string"))
    return df.select(*key, F.when(t.rlike(DOUBLE_TEXT), t.try_cast("float")).alias(f"{prefix}_float"),
                     F.when(t.rlike(LONG_TEXT), t.try_cast("int")).alias(f"{prefix}_int"))


def parse_numbers(df: DataFrame, column: str, key: Sequence[str] = ("row_id",),
                  prefix: str = "amount") -> DataFrame:
    return df.select(*key, parse_double(column).alias(f"{prefix}_double"),
                     parse_long(column).alias(f"{prefix}_long"))


def strip_characters(c: str | Column, chars: str = '\\"') -> Column:
    """The text with every character of ``chars`` removed (backslash and double quote)."""
    return F.translate(F.col(c) if isinstance(c, str) else c, chars, "")


def derive_columns(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add one text column per rule; a rule is a Spark SQL expression over named columns."""
    return df.withColumns({name: F.expr(expr).cast("string") for name, expr in rules.items()})


def transform_steps(feed_rules: DataFrame) -> DataFrame:
    """The named steps of TRANSFORM rules: (feed_id, step_name, expression), from the XML."""
    rows = feed_rules.filter(F.col("rule_kind") == "TRANSFORM").select(
        "feed_id",
        F.xpath("xmldata", F.lit("/transform/step/@name")).alias("_n"),
        F.xpath("xmldata", F.lit("/transform/step/@expr")).alias("_e"))
    return rows.select("feed_id", F.explode(F.arrays_zip("_n", "_e")).alias("s")).select(
        "feed_id", F.col("s._n").alias("step_name"), F.col("s._e").alias("expression"))


# Unary text functions a transform step may nest around one positional column, as in
# trim(upper(col3)).
STEP_FUNCTIONS = ("trim", "ltrim", "rtrim", "upper", "lower")
STEP_SHAPE = r"^\s*((?:[a-z]+\()*)col(\d+)(\)*)\s*$"


def rule_steps(feed_rules: DataFrame) -> DataFrame:
    """Every step of every TRANSFORM rule, parsed: (feed_id, rule_no, step_no, step_name,
    expression, functions, col_no). ``functions`` lists the nested functions outermost first;
    a step of another shape, or naming an unknown function, gets NULL ``functions``.

    A feed may hold several TRANSFORM rules; ``rule_no`` numbers them by their XML text, so
    the numbering does not depend on file order. A rule without XML has no steps.
    """
    rules = (feed_rules.filter((F.col("rule_kind") == "TRANSFORM") & F.col("xmldata").isNotNull())
             .select("feed_id", "xmldata").dropDuplicates())
    rules = rules.withColumn("rule_no", F.row_number().over(
        Window.partitionBy("feed_id").orderBy("xmldata")))
    steps = rules.select(
        "feed_id", "rule_no",
        F.posexplode(F.arrays_zip(
            F.xpath("xmldata", F.lit("/transform/step/@name")).alias("n"),
            F.xpath("xmldata", F.lit("/transform/step/@expr")).alias("e"))).alias("step_no", "s"))
    e = F.col("s.e")
    fns = F.filter(F.split(F.regexp_extract(e, STEP_SHAPE, 1), r"\("), lambda x: x != "")
    known = F.forall(fns, lambda x: x.isin(*STEP_FUNCTIONS))
    well_formed = (e.rlike(STEP_SHAPE)
                   & (F.size(fns) == F.length(F.regexp_extract(e, STEP_SHAPE, 3))) & known)
    return steps.select(
        "feed_id", "rule_no", (F.col("step_no") + 1).alias("step_no"),
        F.col("s.n").alias("step_name"), e.alias("expression"),
        F.when(well_formed, fns).alias("functions"),
        F.when(well_formed, F.regexp_extract(e, STEP_SHAPE, 2).cast("int")).alias("col_no"))


# A column by position, with trim or upper around it to any depth.
RECORD_STEP = r"\A((?:trim\(|upper\()*)col([0-9]+)(\)*)\z"


def derive_record_columns(records: DataFrame, feed_config: DataFrame, feed_rules: DataFrame) -> DataFrame:
    """The columns that the TRANSFORM rules of a record's feeds derive from it, one row for each record and step.

    ``records`` hold their columns in ``fields``, col1 first. A record's feeds are those configured for its recon and
    side. ``value`` is NULL past the record's width and for a step of another form; a record without steps gives one
    row. Upper case makes and drops no space, so the order of the functions around a column does not matter. The steps
    of a recon's side are joined as one array, so a record moves once, not once for each step.
    """
    text = F.col("expression")
    functions = F.regexp_extract(text, RECORD_STEP, 1)
    closed = F.length(F.regexp_extract(text, RECORD_STEP, 3)) == F.regexp_count(functions, F.lit(r"\("))
    steps = transform_steps(feed_rules).select(
        "feed_id", "step_name", "expression", functions.contains("trim").alias("trims"),
        functions.contains("upper").alias("uppers"),
        F.when(text.rlike(RECORD_STEP) & closed, F.regexp_extract(text, RECORD_STEP, 2).try_cast("int")).alias("col_no"))
    feeds = feed_config.select(F.col("reconid").alias("recon_id"), "side", "feed_id").distinct()
    per_side = feeds.join(steps, "feed_id").groupBy("recon_id", "side").agg(F.collect_list(F.struct(
        "feed_id", "step_name", "expression", "trims", "uppers", "col_no")).alias("steps"))

    def derive(step: Column) -> Column:
        value = F.get("fields", step["col_no"] - 1)
        value = F.when(step["trims"], F.trim(value)).otherwise(value)
        return F.struct(step["feed_id"].alias("feed_id"), step["step_name"].alias("step_name"),
                        step["expression"].alias("expression"),
                        F.when(step["uppers"], F.upper(value)).otherwise(value).alias("value"))

    return (records.select("record_id", "recon_id", "side", "fields").join(per_side, ["recon_id", "side"], "left")
            .select("record_id", F.explode_outer(F.transform("steps", derive)).alias("derived"))
            .select("record_id", "derived.*"))

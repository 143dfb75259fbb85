"""Find credentials in every version of every file, reading each distinct content once.

The ledger is a table of contents (by SHA-256) with the rules they were scanned with and what was found. A scan
addresses all given texts by content, drops the pairs of content and rule version that the ledger already holds,
scans one copy of each remaining content, appends the outcome to the ledger, and joins the findings back to every
row that has that content. A later scan of a grown history thus reads new contents only, and a changed rule is
run alone.

All steps are DataFrame expressions. A null text counts as empty and has no findings. Repeated rows and null keys
stay as they are: the result has the rows and columns of the input, with ``findings`` added.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import spread_scan


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of one of its groups (0: the whole match).

    Shorter matches are dropped, but still take up their characters. Raise ``version`` with every change.
    """

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^/\s:@]{1,64}:[^/\s:@]{3,64}@"),
)

FINDING = "struct<start:int,rule:int,end:int,kind:string>"


def spans(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule as structs (start, rule number, end, kind), in code points, end exclusive.

    The texts between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    none = F.expr(f"cast(array() as array<{FINDING}>)")
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, 0).alias("match"),
                         F.regexp_extract_all(text, pattern, rule.group).alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"),
                                 F.lit(rule.name).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(item["value"]) >= rule.least,
                                                F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    # Most texts hold no match, which a plain test tells at less cost.
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda s: s["found"])).otherwise(none)


def scan_history(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text",
                 name: str = "findings") -> DataFrame:
    """``versions`` with a column ``name``: the spans of all rules by start, then in the order of the rules.

    ``ledger`` is a folder that successive scans share; the first scan creates it.
    """
    spark = versions.sparkSession
    keys, none = F.array(*[F.lit(r.key) for r in rules]), F.expr(f"cast(array() as array<{FINDING}>)")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(content, 256))

    schema = f"blob binary, scanned array<string>, findings array<{FINDING}>"
    contents = spread_scan(versions.select(text)).select(blob.alias("blob"), content.alias("content"))
    if _exists(spark, ledger):
        seen = (spark.read.schema(schema).parquet(ledger).groupBy("blob")
                .agg(F.flatten(F.collect_list("scanned")).alias("seen")))
        contents = (contents.join(seen, "blob", "left")
                    .withColumn("due", F.coalesce(F.array_except(keys, "seen"), keys))
                    .filter(F.size("due") > 0))
    else:
        contents = contents.withColumn("due", keys)
    once = contents.groupBy("blob").agg(F.first("content").alias("content"), F.first("due").alias("due"))
    found = F.concat(*[F.when(F.array_contains("due", r.key), spans(F.col("content"), r, i)).otherwise(none)
                       for i, r in enumerate(rules)])
    once.select("blob", F.col("due").alias("scanned"), found.alias("findings")).write.mode("append").parquet(ledger)

    # A ledger row counts for the rules that it was scanned with, if these are still the current versions.
    current = F.transform(F.array_intersect("scanned", keys), lambda k: F.split(k, "@")[0])
    number = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    known = (spark.read.schema(schema).parquet(ledger).filter(F.size("findings") > 0)
             .withColumn("current", current)
             .select("blob", F.filter("findings", lambda f: F.array_contains("current", f["kind"])).alias("findings"))
             .groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("findings"))
             .select(F.col("blob").alias("_blob"), F.array_sort(F.transform("findings", lambda f: F.struct(
                 f["start"].alias("start"), number[f["kind"]].alias("rule"), f["end"].alias("end"),
                 f["kind"].alias("kind")))).alias("_findings")))
    kept = [c for c in versions.columns if c != name]
    return (versions.withColumn("_blob", blob).join(known, "_blob", "left")
            .select(*kept, F.coalesce("_findings", none).alias(name)))


def _exists(spark, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def listed(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span replaced by ``mark``; overlapping spans are replaced together."""
    def step(state: Column, f: Column) -> Column:
        gap = F.when(f["start"] >= state["at"],
                     F.concat(F.substring(text, state["at"] + 1, f["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"),
                        F.concat(state["out"], F.coalesce(gap, F.lit(""))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(findings, start, step,
                      lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, cut).otherwise(text)

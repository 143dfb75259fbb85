"""Rearrange documents for fill-in-the-middle training.

A text is a row of units: a word with the white space before it, or white space at the end. One ``fullmatch`` of
``(unit)*`` keeps the end of every repetition, so their number and both cuts come from one list of ends. Prefix and
middle may be empty. The draws behind the cuts and the form depend on the seed and ``doc_id`` alone, so a
repeated run gives the same output, whatever its partitions.

A null text counts as empty, a null doc_id as an empty one. Rows with the same doc_id get the same draws. A text that
is empty or holds one of the marks stays plain.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import spread_scan
from feedlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*")
# Code points matched at a time. The matcher keeps about 200 bytes for each unit, so longer texts go in stretches.
STRETCH = 500_000
CUTS = "struct<n: long, first: long, second: long>"


def unit_ends(text: str, stretch: int = STRETCH) -> list[int]:
    """Where each unit ends. Texts of up to ``stretch`` code points take one match."""
    ends: list[int] = []
    start, size = 0, stretch
    while start < len(text):
        stop = min(start + size, len(text))
        found = UNITS.fullmatch(text, start, stop).ends(1)
        if stop < len(text):
            found.pop()  # the stretch may end inside this unit, which starts the next one
        if found:
            ends += found
            start, size = found[-1], stretch
        else:
            size *= 2
    return ends


def cut_points(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units, and code points before the earlier and the later cut."""
    out = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
        ends = unit_ends(text.as_py().decode("utf-8", "surrogateescape"))
        n = len(ends)
        low, high = sorted((a % (n + 1), b % (n + 1)))
        ends.append(0)  # a cut after no unit: ends[-1] is 0
        out.append({"n": n, "first": ends[low - 1], "second": ends[high - 1]})
    kind = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])
    return pa.array(out, kind)


def draws(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers for each doc_id: the first groups of a SHA-256."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, percent_suffix_first: int = 80) -> DataFrame:
    """``doc_id``, units ``n``, ``form``, the rearranged text ``output``, and the lengths of prefix and middle.

    ``percent`` of the documents are rearranged. Of these, ``percent_suffix_first`` start with the suffix (form
    ``spm``), the others with the prefix (``psm``). Both lengths are null where the form is ``plain``.
    """
    ship_package(docs.sparkSession)
    one, other, rearranged, suffix_first = draws(seed)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(mark)
    form = (F.when((text == "") | marked | (rearranged % 100 >= percent), "plain")
            .when(suffix_first % 100 < percent_suffix_first, "spm").otherwise("psm"))
    cut = (spread_scan(docs.select("doc_id", text.alias("text")))
           .withColumn("form", form)
           .withColumn("cuts", F.arrow_udf(cut_points, CUTS)(F.col("text").cast("binary"), one, other)))
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix = F.col("text").substr(F.lit(1), first)
    middle = F.col("text").substr(first + 1, second - first)
    suffix = F.col("text").substr(second + 1, F.length("text"))
    output = (F.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cuts.n").alias("n"), "form", output.alias("output"),
                      F.when(moved, F.col("cuts.first")).alias("prefix_chars"),
                      F.when(moved, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text as it was. Each mark is in a rearranged text once, as texts that hold one stay plain."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "spm", F.concat(part[2], part[3], part[1]))
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(output))

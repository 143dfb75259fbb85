"""Find benchmark items in a corpus, near copies included.

Documents are cut into windows of the items' own sizes. Each window and each item gets a 64-bit SimHash of its
word shingles. Two fingerprints within Hamming radius ``RADIUS`` agree in at least one of ``RADIUS + 1`` blocks of
bits, so a join on (window size, block number, block value) yields all pairs within the radius. The pairs that
remain are compared exactly, by the weighted Jaccard similarity of their shingles; a shingle weighs more the fewer
items have it.

Only windows that share a shingle with an item can be similar to it. Such windows are found first, at the places
where a document has an item's shingle, so the fingerprints are taken of few windows, each aligned with an item. An
item meets only the windows that its own shingles placed, so the pairs compared grow with shared shingles and not with
windows times items. A changed copy whose similarity reaches the threshold only in a window between these places is
not reported.

All steps are DataFrame expressions. Words are compared in lower case. An item or text of fewer words than a
shingle counts as one shingle; null and empty ones match nothing. Each distinct text is judged once, and the findings
hold for every row that has it, whatever its doc_id. Items are told apart by their texts too, so item_id may repeat
or be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import spread_scan
from feedlens.session import materialize

SHINGLE_WORDS = 5
RADIUS = 20  # 21 blocks of 3 bits; of windows at similarity 0.8, about 1 in 3,000 lies beyond
# Item shingles are broadcast up to this many rows of four numbers (about 50 MB); beyond it, the join shuffles.
BROADCAST_ROWS = 1_000_000


def shingles(words: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, or of all words where there are fewer; null without words.

    The words are handed over as a lambda's argument, so that they are split once and not for each shingle.
    """
    def runs(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, each).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))

    return F.get(F.transform(F.array(words), runs), F.lit(0))


def with_shingles(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``key`` and the shingles of every row, by position."""
    words = F.array_remove(F.split(F.lower(F.col("text").cast("string")), "[\\x20\\x09-\\x0D]+"), "")
    return rows.select(key, shingles(words, size).alias("shingles"))


def text_key() -> Column:
    """The number that stands for a row's text; rows of equal text share it."""
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """The SimHash of each window, from one row (keys, shingle, weight) for each of its shingles."""
    votes = [F.sum(F.when(F.col("shingle").bitwiseAND(F.lit(1 << b) if b < 63 else F.lit(-(1 << 63))) != 0,
                          F.col("weight")).otherwise(-F.col("weight"))).alias(f"b{b}") for b in range(64)]
    bits = [F.when(F.col(f"b{b}") > 0, F.lit(1 << b) if b < 63 else F.lit(-(1 << 63))).otherwise(F.lit(0).cast("long"))
            for b in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return (windows.groupBy(*keys).agg(*votes, F.sum("weight").alias("total"))
            .select(*keys, "total", total.alias("fingerprint")))


def blocks(rows: DataFrame) -> DataFrame:
    """Each row once for each block of its fingerprint's bits."""
    width = 64 // (RADIUS + 1)
    cut = [F.struct(F.lit(b).alias("no"),
                    F.shiftrightunsigned("fingerprint", b * width).bitwiseAND(F.lit((1 << width) - 1)).alias("bits"))
           for b in range(RADIUS + 1)]
    return rows.withColumn("block", F.explode(F.array(*cut)))


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each row of ``docs`` and item found in it: doc_id, item_id, start (word) and similarity.

    ``docs`` has doc_id and text, ``items`` has item_id and text.
    """
    found = materialize(search_texts(docs, items, least, size), "found")
    found = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    return (docs.select("doc_id", text_key().alias("text_key")).join(found, "text_key")
            .select("doc_id", "item_id", "start", "similarity"))


def search_texts(docs: DataFrame, items: DataFrame, least: float = 0.8, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each distinct text of ``docs`` and item found in it: text_key, item_id, start and similarity."""
    items = items.select("item_id", text_key().alias("item_key"), F.col("text").cast("string").alias("text")).distinct()
    known = with_shingles(items.select("item_key", "text").distinct(), "item_key", size).filter("shingles is not null")
    placed = known.select("item_key", F.size("shingles").alias("length"), F.posexplode("shingles").alias("at", "shingle"))
    n_items = F.lit(max(1, known.count()))
    weights = placed.groupBy("shingle").agg(F.log1p(n_items / F.countDistinct("item_key")).alias("weight"))
    unseen = F.log1p(n_items)
    placed = materialize(placed.join(weights, "shingle"), "items")

    # 1. Windows: where a document has an item's shingle, the item would begin at one word.
    starts = placed.select("shingle", "at", "length", "item_key")
    starts = F.broadcast(starts) if starts.count() <= BROADCAST_ROWS else starts
    corpus = docs.select(text_key().alias("text_key"), F.col("text").cast("string").alias("text"))
    windows = (with_shingles(spread_scan(corpus), "text_key", size)
               .select("text_key", F.posexplode("shingles").alias("pos", "shingle"))
               .join(starts, "shingle")
               .select("text_key", F.greatest(F.lit(0), F.col("pos") - F.col("at")).alias("start"), "length", "item_key").distinct())
    aligned = materialize(windows, "windows")
    window = ["text_key", "start", "length"]
    windows = aligned.select(*window).distinct()

    # 2. Their shingles, and fingerprints of both sides.
    met = windows.select("text_key").distinct()
    met = F.broadcast(met) if met.count() <= BROADCAST_ROWS else met
    cut = (with_shingles(corpus.join(met, "text_key", "left_semi").distinct(), "text_key", size)
           .join(windows, "text_key")
           .select("text_key", "start", "length", F.explode(F.array_distinct(F.slice(
               "shingles", F.col("start") + 1, F.col("length")))).alias("shingle")))
    cut = materialize(cut.join(weights, "shingle", "left").withColumn("weight", F.coalesce("weight", unseen)), "cut")
    ours = blocks(fingerprints(cut, window).join(aligned, window))
    theirs = blocks(fingerprints(placed.dropDuplicates(["item_key", "shingle"]), ["item_key", "length"]))
    theirs = theirs.select("item_key", "length", "block", F.col("fingerprint").alias("item_print"),
                           F.col("total").alias("item_total"))
    near = (ours.join(theirs, ["item_key", "length", "block"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select(*window, "item_key", "total", "item_total").distinct())

    # 3. The exact weighted similarity of what is left.
    shared = (near.join(cut, window).join(placed.select("item_key", "shingle").distinct(), ["item_key", "shingle"])
              .groupBy("text_key", "start", "item_key").agg(
                  F.sum("weight").alias("both"), F.first("total").alias("total"), F.first("item_total").alias("other")))
    similarity = F.col("both") / (F.col("total") + F.col("other") - F.col("both"))
    found = (shared.withColumn("similarity", similarity).filter(F.col("similarity") >= least - 1e-9)
             .groupBy("text_key", "item_key").agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
                                                  F.max("similarity").alias("similarity")))
    return found.join(items.drop("text"), "item_key").select("text_key", "item_id", "start", "similarity")

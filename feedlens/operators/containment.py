"""Join texts with the names they contain, searching all names in one pass over each text.

An Aho-Corasick automaton holds the names of a part (say, the files of one log) and reports every occurrence of every
name while it reads a text once. The time does not depend on the number of names, and no row is made for anything but
true pairs.

Rows are dealt out by part and block of positions, so a part with many texts is searched by many tasks. In each block
the names come first and the texts stream past them, so a task holds the names alone. The names of a part with very
many are dealt over several automatons, each of which reads all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedlens.session import materialize, ship_package

BLOCK_TEXTS = 100_000  # positions of a part that one task searches
BLOCK_NAMES = 50_000   # names in one automaton; with names of 60 characters, up to 150 MB
BROADCAST_PARTS = 100_000  # parts with more names than that are broadcast up to this number of rows

START, NAME, TEXT = range(3)


class NameFinder:
    """The names that each of a row of texts contains. Texts and names are UTF-8 bytes."""

    def __init__(self) -> None:
        self.rows: dict[bytes, list[int]] = {}
        self.columns: list[pa.Array] = []
        self.automaton = None
        self.n = 0

    def add(self, names: pa.Array, columns: pa.Array) -> None:
        for k, name in enumerate(names.to_pylist(), start=self.n):
            self.rows.setdefault(name, []).append(k)
        self.columns.append(columns)
        self.n += len(names)

    def search(self, texts: pa.Array) -> tuple[list[int], pa.Array]:
        """For every pair, the text's place in ``texts`` and the columns of the name."""
        if self.automaton is None:
            import ahocorasick
            self.automaton = ahocorasick.Automaton()
            for name, rows in self.rows.items():
                self.automaton.add_word(name.decode("latin-1"), (name, rows))  # one letter for each byte
            self.automaton.make_automaton()
            self.columns = [pa.concat_arrays(self.columns)]
        at, found = [], []
        for place, text in enumerate(texts):
            for rows in dict(hit for _, hit in self.automaton.iter(text.as_py().decode("latin-1"))).values():
                found += rows
                at += [place] * len(rows)
        return at, self.columns[0].take(pa.array(found, pa.int64()))


def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks one after another: a start row, names, texts. Pairs come as the columns of both."""
    finder = NameFinder()
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        edges = np.flatnonzero((np.diff(kinds) != 0) | (kinds[1:] == START)) + 1
        for start, end in zip([0, *edges], [*edges, len(kinds)]):
            rows = batch.slice(start, end - start)
            if kinds[start] == START:
                finder = NameFinder()
            elif kinds[start] == NAME:
                finder.add(rows["body"], rows["found"])
            elif finder.n:
                at, found = finder.search(rows["body"])
                if at:
                    text = rows["text"].take(pa.array(at, pa.int64()))
                    yield pa.RecordBatch.from_arrays([text, found], ["text", "found"])


def contains_pairs(texts: DataFrame, names: DataFrame, part: str, keys: list[str], text_col: str,
                   name_col: str) -> DataFrame:
    """``part``, ``keys`` of the text and all columns of the name, for every text of a part that contains the name.

    The first of ``keys`` numbers the texts of a part; by it they are dealt out. ``texts`` and ``names`` are read more
    than once. Null texts, null or empty names, and null parts are in no pair. Repeated rows give repeated pairs.
    """
    ship_package(texts.sparkSession)
    names = materialize(names.filter(F.col(part).isNotNull() & (F.length(name_col) > 0)), "names")
    texts = texts.filter(F.col(part).isNotNull() & F.col(text_col).isNotNull())
    others = [c for c in names.columns if c != part]
    block = F.floor(F.coalesce(F.col(keys[0]), F.lit(0)) / BLOCK_TEXTS).alias("_block")

    crowded = (names.groupBy(part).agg(F.ceil(F.count(F.lit(1)) / BLOCK_NAMES).alias("_sets")).filter("_sets > 1"))
    n_crowded = crowded.count()

    def with_sets(df: DataFrame) -> DataFrame:
        """``_sets``: the number of automatons that hold the names of the row's part."""
        if n_crowded == 0:
            return df.withColumn("_sets", F.lit(1).cast("bigint"))
        few = F.broadcast(crowded) if n_crowded <= BROADCAST_PARTS else crowded
        return df.join(few, part, "left").withColumn("_sets", F.coalesce("_sets", F.lit(1)))

    every_set = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_sets") - 1)).alias("_set")
    body = with_sets(texts.select(part, block, F.col(text_col).cast("binary").alias("body"), F.struct(part, *keys).alias("text")))
    blocks = with_sets(texts.select(part, block).distinct())
    text_type, found_type = body.schema["text"].dataType, StructType([names.schema[c] for c in others])

    def rows(df: DataFrame, kind: int, set_, **columns) -> DataFrame:
        kinds = {"body": "binary", "text": text_type, "found": found_type}
        return df.select(part, "_block", set_, F.lit(kind).alias("kind"),
                         *[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    own_set = F.pmod(F.xxhash64(name_col), F.col("_sets")).alias("_set")
    dealt = (rows(blocks, START, every_set)
             .union(rows(blocks.join(names, part), NAME, own_set, body=F.col(name_col), found=F.struct(*others)))
             .union(rows(body, TEXT, every_set, body=F.col("body"), text=F.col("text")))
             .repartition(part, "_block", "_set").sortWithinPartitions(part, "_block", "_set", "kind"))
    pairs = dealt.select("kind", "body", "text", "found").mapInArrow(
        search_blocks, StructType([StructField("text", text_type), StructField("found", found_type)]))
    return pairs.select("text.*", "found.*")

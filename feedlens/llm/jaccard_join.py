"""Exact Jaccard similarity join of documents on word shingles, by set size.

Documents with the same shingle set form one class; classes are compared. Two sets of sizes a and b are similar
when they share at least ``overlap(a, b)`` shingles.

*Light* sets, up to a boundary, list their subsets of that fixed size: two light sets are similar exactly when they
list the same subset. All sets with a common subset link to the smallest of them.

*Heavy* sets scan inverted lists. By the prefix principle, similar sets share some of their first shingles in any
common order. A set therefore enters with a sketch, its first shingles by hash. A set that shares too few of these
with others leaves, which makes shingles of others unshared in turn, so this goes on until few more leave. Of what
is left, only the rarest shingles make lists, so a passage that many documents share makes no long one. In each
list, the set with the fewest shingles of its own leads, and the others are compared with it. Members that are not
similar to their leader are compared with the rest of the leader's group, in square blocks of bounded size. Each
block returns a spanning forest of its links, never all pairs.

The boundary is the one of least cost: subsets to list on one side, shingles to index and move on the other.

Texts are compared in ASCII lower case. Null and empty texts have no shingles and link with nothing. Rows with a
repeated or null doc_id are compared by their texts like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.text import returning_memory, shingle_set, spread_scan, whole_text
from feedlens.session import materialize, ship_package

LIGHT_MOST = 40  # the boundary is sought up to this size
BLOCK_SETS = 1024  # sets on each side of a block of comparisons
SKETCH_BITS = 40  # bits of a shingle's hash in the search for heavy sets that may be similar
BROADCAST_IDS = 1_000_000  # ids to pick texts by are broadcast up to this number (16 MB), else joined by a shuffle


class Threshold:
    """Sizes that follow from a least similarity in percent.

    ``common`` is the percentage of a set's shingles that sketches of similar sets have in common at least. Sketches
    grow with it, and fewer sets pass that share shingles by chance.
    """

    def __init__(self, percent: int, common: int = 5):
        self.percent, self.common = percent, common

    def partner(self, n: int) -> int:
        """The smallest size of a set that is similar to one of size ``n``."""
        return -(-self.percent * n // 100)

    def overlap(self, a: int, b: int) -> int:
        return -(-self.percent * (a + b) // (100 + self.percent))

    def shared(self, n: int) -> int:
        """How many shingles the sketches of two sets of size ``n`` or more share, if they are similar."""
        return max(1, n * self.common // 100)

    def sketch(self, n: int) -> int:
        return min(n, n - self.partner(n) + self.shared(n))

    def subset_sizes(self, n: int, most: int) -> list[int]:
        """The overlaps that a light set of size ``n`` can need with others of at most ``most`` shingles."""
        needs = {self.overlap(n, m) for m in range(self.partner(n), most + 1) if self.partner(m) <= n}
        return sorted(c for c in needs if c <= n)


def light_boundary(counts: dict[int, int], limit: Threshold, most: int = LIGHT_MOST) -> int:
    """The largest size of light sets at which the total cost is least; ``counts`` has the sets of each size."""
    def cost(x: int) -> int:
        light = sum(k * sum(comb(n, c) for c in limit.subset_sizes(n, x)) for n, k in counts.items() if n <= x)
        return light + sum(k * (2 * limit.sketch(n) + n) for n, k in counts.items() if n >= limit.partner(x + 1))
    return min(range(most + 1), key=cost)


def shingle_sets(docs: DataFrame, size: int, limit: Threshold, whole: bool) -> DataFrame:
    """doc_id, n_shingles and set_id (a 128-bit hash of the set) with a sketch of each set, or the ``whole`` set."""
    column = "shingles binary" if whole else "sketch array<long>"

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.binary() if whole else pa.list_(pa.int64())
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part, sizes, ids, last = batch.slice(i, 1000), [], [], []
                for text in part.column(1).to_pylist():
                    found = shingle_set(text, size)
                    n = len(found)
                    sizes.append(n)
                    ids.append(xxhash.xxh3_128_digest(found.tobytes()) if n else None)
                    first = n if n <= LIGHT_MOST else limit.sketch(n)
                    last.append(found.tobytes() if whole else found[:first].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int32()), pa.array(ids, pa.binary()), pa.array(last, kind)],
                    ["doc_id", "n_shingles", "set_id", column.split()[0]])

    return (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
            .mapInArrow(returning_memory(sets), f"doc_id long, n_shingles int, set_id binary, {column}"))


def light_links(classes: DataFrame, boundary: int, limit: Threshold) -> DataFrame:
    """Links (a, b) among sets of at most ``boundary`` shingles, through common subsets."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, n, sketch in zip(*(c.to_pylist() for c in batch.columns)):
                members, keys, sizes = np.array(sketch, np.int64), [], []
                for c in limit.subset_sizes(n, boundary):
                    chosen = np.array(list(combinations(range(n), c)), np.int64).reshape(-1, c)
                    keys += [xxhash.xxh3_64_intdigest(row.tobytes(), seed=c) - (1 << 63) for row in members[chosen]]
                    sizes += [c] * len(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node] * len(keys), pa.int64()), pa.array([n] * len(keys), pa.int32()),
                     pa.array(sizes, pa.int32()), pa.array(keys, pa.int64())], ["node", "n", "size", "subset"])

    light = classes.filter(F.col("n") <= boundary).select("node", "n", "sketch")
    listed = light.mapInArrow(subsets, "node long, n int, size int, subset long")
    least = listed.groupBy("subset").agg(F.min(F.struct("n", "node")).alias("first"), F.count("*").alias("k"))
    need = F.ceil(F.lit(limit.percent) * (F.col("n") + F.col("first.n")) / F.lit(100 + limit.percent))
    return (listed.join(least.filter("k > 1"), "subset").filter(need <= F.col("size"))
            .select(F.col("first.node").alias("a"), F.col("node").alias("b")))


def heavy_groups(classes: DataFrame, limit: Threshold) -> DataFrame:
    """(leader, member) for sets that meet in an inverted list; similar sets share a leader, or one leads the other."""
    p = limit.percent
    partner = F.ceil(F.col("n") * p / 100)

    def shared(n: Column) -> Column:
        return F.greatest(F.lit(1), F.floor(n * limit.common / 100))

    size = F.least(F.col("n"), F.col("n") - partner + shared(F.col("n"))).cast("int")
    least = shared(partner).cast("int")
    sizes = classes.select("node", size.alias("size"), least.alias("least"))
    # Part of a hash is enough to find sets that may be similar, and takes less room in every shuffle. Shingles that then
    # look alike only add comparisons.
    short = F.transform(F.slice("sketch", F.lit(1), size), lambda h: h.bitwiseAND(F.lit((1 << SKETCH_BITS) - 1)))
    sets = classes.select("node", short.alias("shingles"))

    def entries(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A row for each shingle of each set, and the number of sets of the shingles that two or more have."""
        rows = sets.select("node", F.explode("shingles").alias("shingle"))
        return rows, rows.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")

    before, left = None, None  # numbers of sets
    while before is None or left < 0.9 * before:
        rows, common = entries(sets)
        known = rows.join(common.select("shingle"), "shingle").groupBy("node").agg(F.collect_list("shingle").alias("shingles"))
        known = known.join(sizes, "node").filter(F.size("shingles") >= F.col("least")).select("node", "shingles")
        sets = materialize(known, "shared")
        before, left = left, sets.count()
    rows, common = entries(sets)
    known = (rows.join(common, "shingle").groupBy("node")
             .agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("known")).join(sizes, "node"))
    # Shingles that no other set has are the rarest of all, so they take up the first places.
    rarest = F.slice("known", F.lit(1), F.greatest(F.lit(0), F.size("known") - F.col("least") + 1))
    lists = materialize(known.select("node", (1 - F.size("known") / F.col("size")).alias("own"),
                                     F.explode(rarest["shingle"]).alias("shingle")), "lists")
    leaders = (lists.groupBy("shingle").agg(F.min(F.struct("own", "node")).alias("first"), F.count("*").alias("k"))
               .filter("k > 1").select("shingle", F.col("first.node").alias("leader")))
    return (lists.join(leaders, "shingle").filter("node <> leader")
            .select("leader", F.col("node").alias("member")).distinct())


def compare(members: DataFrame, probes: DataFrame, limit: Threshold) -> DataFrame:
    """Links between the members and the probes (key, node, shingles) of each key, as a spanning forest."""
    def links(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left.column("node").to_pylist()
        sets = [np.frombuffer(b, np.uint64) for b in left.column("shingles").to_pylist()]
        a, b = [], []
        if ids and len(right):
            values, coded = np.unique(np.concatenate(sets), return_inverse=True)
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            flags, root = np.zeros(len(values), np.int32), {}

            def find(x: int) -> int:
                while (up := root.setdefault(x, x)) != x:
                    root[x] = x = root[up]
                return x

            for probe, blob in zip(right.column("node").to_pylist(), right.column("shingles").to_pylist()):
                own = np.frombuffer(blob, np.uint64)
                at = np.searchsorted(values, own)
                at = at[(at < len(values)) & (values[np.minimum(at, len(values) - 1)] == own)]
                flags[at] = 1
                both = np.add.reduceat(flags[coded], starts)
                flags[at] = 0
                for i in np.flatnonzero(100 * both >= limit.percent * (sizes + len(own) - both)).tolist():
                    x, y = find(ids[i]), find(probe)
                    if x != y:
                        root[x] = y
                        a.append(probe)
                        b.append(ids[i])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Both sides may stem from one table; new names keep their columns apart.
    left, right = (rows.select(*[F.col(c).alias(c) for c in ("key", "node", "shingles")]) for rows in (members, probes))
    return left.groupBy("key").cogroup(right.groupBy("key")).applyInArrow(links, "a long, b long")


def heavy_links(groups: DataFrame, sets: DataFrame, limit: Threshold) -> DataFrame:
    """Links (a, b) among the members of each leader's group, the leader included."""
    def dealt(rows: DataFrame, part: Column, others: Column | None) -> DataFrame:
        """Each row once for every block that its part of the group takes part in."""
        each = F.lit(0) if others is None else F.explode(F.sequence(F.lit(0), others - 1))
        return rows.withColumn("part", part).withColumn("other", each)

    def blocks_of(n: str) -> Column:
        return F.ceil(F.col(n) / BLOCK_SETS).cast("int")

    def share(blocks: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64("member", F.lit(salt)), blocks).cast("int")

    sizes = groups.groupBy("leader").agg(F.count("*").alias("n"))
    sized = groups.join(sizes, "leader")
    owned = sets.select(F.col("node").alias("member"), "shingles")
    leads = sets.select(F.col("node").alias("leader"), F.col("shingles"))

    # 1. Every member with its leader, whose set goes once to each block of members.
    members = dealt(sized, share(blocks_of("n"), 0), None).join(owned, "member")
    first = dealt(sizes.join(leads, "leader"), F.lit(0), blocks_of("n")).select(
        F.struct("leader", F.col("other").alias("part")).alias("key"), F.col("leader").alias("node"), "shingles")
    members = members.select(F.struct("leader", "part").alias("key"), F.col("member").alias("node"), "shingles")
    stars = materialize(compare(members, first, limit), "stars")

    # 2. Members without a link to their leader, with all members of the group, in blocks.
    alone = groups.join(stars.select(F.col("a").alias("leader"), F.col("b").alias("member")), ["leader", "member"],
                        "left_anti")
    grid = sizes.join(alone.groupBy("leader").agg(F.count("*").alias("k")), "leader").filter("n > 1")
    left = dealt(groups.join(grid, "leader"), share(blocks_of("n"), 0), blocks_of("k")).select(
        F.struct("leader", "part", "other").alias("key"), "member")
    right = dealt(alone.join(grid, "leader"), share(blocks_of("k"), 1), blocks_of("n")).select(
        F.struct("leader", F.col("other").alias("part"), F.col("part").alias("other")).alias("key"), "member")
    rest = compare(left.join(owned, "member").withColumnRenamed("member", "node"),
                   right.join(owned, "member").withColumnRenamed("member", "node"), limit)
    return stars.union(rest)


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id reachable over links between similar documents.

    Documents are similar when their sets of ``size``-word shingles share at least ``percent`` percent of the
    shingles that either has.
    """
    ship_package(docs.sparkSession)
    limit = Threshold(percent, 15 if size <= 3 else 8)  # short shingles agree by chance more often
    sketched = shingle_sets(spread_scan(docs.select("doc_id", "text")), size, limit, whole=False)
    all_sets = materialize(sketched.drop("sketch"), "sets")
    classes = materialize(
        sketched.filter("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    counts = dict(classes.groupBy(F.least("n", F.lit(2 * LIGHT_MOST)).alias("n")).count().collect())
    boundary = light_boundary(counts, limit)

    light = light_links(classes, boundary, limit)
    groups = materialize(heavy_groups(classes.filter(F.col("n") >= limit.partner(boundary + 1)), limit), "groups")
    wanted = groups.select(F.col("leader").alias("node")).union(groups.select("member")).distinct()
    wanted = materialize(classes.select("node", "set_id", "doc_id").join(wanted, "node"), "wanted")
    ids = wanted.select(F.col("doc_id").alias("_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    # Rows may share a doc_id, so each text is told by its set.
    sets = materialize(shingle_sets(texts, size, limit, whole=True).select("set_id", "shingles")
                       .join(wanted.select("set_id", "node"), "set_id").select("node", "shingles")
                       .dropDuplicates(["node"]), "shingles")
    found = components(light.union(heavy_links(groups, sets, limit)))

    rooted = (classes.select("set_id", "doc_id", "node").join(found, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(least, "root").select("set_id", "component_id")
    return (all_sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))

"""Parquet tables laid out by key, so that a merge rewrites only the parts that hold keys of the load.

A row's part is the hash of its key columns modulo the number of parts. Each write puts its rows into a new folder, one
sub-folder for each part, and then names the folders that now make up the table in a small file. Readers see the
former version until that file is in place, and a failed or repeated write changes nothing for them.

Rows without a full key match no load. They lie in folders of their own, to which loads only add. As a table grows, a
merge lays it out anew over more parts.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.sources.readers import hadoop_path

PART_ROWS = 5_000_000   # rows of a part in a new table
PART_BYTES = 512 << 20  # bytes of a part after a new layout; a merge makes one when parts hold four times that
KEYLESS = -1
PART = "_key_part"


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take the source row, new keys are inserted, other target rows stay.

    Plain equality: NULL keys never match, so a NULL-key source row is
    inserted. Equal to a MERGE when keys are unique on both sides.
    """
    keys = list(keys)
    matchable = source.dropna("any", subset=keys).select(*keys).distinct()
    kept = target.join(matchable, on=keys, how="left_anti")
    merged = kept.select(*target.columns).unionByName(source, allowMissingColumns=True)
    return merged.select(*target.columns, *[c for c in source.columns if c not in target.columns])


class KeyedTable:
    """The versions of one table under ``root``. ``key`` names the columns whose hash places a row."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self.spark, self.root, self.key = spark, root.rstrip("/"), list(key)

    # A version is {"schema", "key_types", "parts", "files": {part: [[folder, bytes], ...]}}.

    def _path(self, version: int) -> str:
        return f"{self.root}/versions/v{version:06d}.json"

    def describe(self, version: int) -> dict | None:
        """What makes up a version, None if there is none."""
        where, fs = hadoop_path(self.spark, self._path(version))
        if not fs.exists(where):
            return None
        stream = fs.open(where)
        try:
            found = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return found | {"files": {int(part): files for part, files in found["files"].items()}}

    def _publish(self, version: int, found: dict) -> None:
        """Write the description beside its place and move it there, so that nobody reads a part of it."""
        where, fs = hadoop_path(self.spark, self._path(version))
        draft, _ = hadoop_path(self.spark, f"{self._path(version)}.{uuid.uuid4().hex}")
        out = fs.create(draft, True)
        try:
            out.write(bytearray(json.dumps(found).encode()))
        finally:
            out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        options[0] = getattr(hadoop, "Options$Rename").OVERWRITE  # a repeated write takes the place of the first
        context = hadoop.FileContext.getFileContext(where.toUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(context.makeQualified(draft), context.makeQualified(where), options)

    def read(self, version: int) -> DataFrame:
        found = self.describe(version)
        if found is None:
            raise FileNotFoundError(self._path(version))
        return self._read(found, found["files"])

    def read_differing(self, old: int, new: int) -> tuple[DataFrame, DataFrame]:
        """Two versions without the parts that consist of the same files in both.

        After a new layout a row may have another part; then both versions are whole.
        """
        found = [self.describe(version) for version in (old, new)]
        for version, known in zip((old, new), found):
            if known is None:
                raise FileNotFoundError(self._path(version))
        before, after = found
        parts = before["files"].keys() | after["files"].keys()
        if (before["parts"], before["key_types"]) == (after["parts"], after["key_types"]):
            parts = {p for p in parts if before["files"].get(p) != after["files"].get(p)}
        return self._read(before, sorted(parts)), self._read(after, sorted(parts))

    def _read(self, found: dict, parts) -> DataFrame:
        schema = StructType.fromJson(found["schema"])
        paths = [f"{self.root}/data/{folder}/{PART}={part}" for part in parts for folder, _ in found["files"].get(part, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _part(self, key_types: dict[str, str], parts: int) -> Column:
        """The part of a row. Values are hashed as the type that the key had when the table was laid out."""
        keyless = F.lit(False)
        for k in self.key:
            keyless = keyless | F.col(k).isNull()
        typed = [F.col(k).try_cast(t) for k, t in key_types.items()]
        return F.when(keyless, KEYLESS).otherwise(F.pmod(F.xxhash64(*typed), F.lit(parts)).cast("int"))

    def _write(self, rows: DataFrame, part: Column) -> dict[int, list]:
        """Write rows to a new folder and return its files' bytes for each part. Large parts are split over tasks."""
        folder = uuid.uuid4().hex
        where, fs = hadoop_path(self.spark, f"{self.root}/data/{folder}")
        rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(str(where))
        sizes: dict[int, int] = {}
        files = fs.listFiles(where, True)
        while files.hasNext():
            status = files.next()
            name = status.getPath().getParent().getName()
            if name.startswith(f"{PART}="):
                number = int(name.removeprefix(f"{PART}="))
                sizes[number] = sizes.get(number, 0) + status.getLen()
        return {number: [[folder, size]] for number, size in sizes.items()}

    def overwrite(self, rows: DataFrame, version: int, parts: int | None = None) -> DataFrame:
        """Write a version that holds ``rows`` alone, repeated ones included."""
        parts = parts or max(1, math.ceil(rows.count() / PART_ROWS))
        types = {k: rows.schema[k].dataType.simpleString() for k in self.key}
        files = self._write(rows, self._part(types, parts))
        self._publish(version, {"schema": rows.schema.jsonValue(), "key_types": types, "parts": parts, "files": files})
        return self.read(version)

    def merge(self, source: DataFrame, version: int, keys: Sequence[str] | None = None) -> DataFrame:
        """Merge ``source`` into the version before by ``keys`` (the table's own by default), see ``merge_rows``.

        Only the parts where the source has rows are read and written. All are where ``keys`` lack a column that
        places the rows, where a column's type changes, or where the table has outgrown its parts.
        """
        before = self.describe(version - 1)
        if before is None:
            return self.overwrite(source, version)
        keys = list(keys or self.key)
        held = sum(size for files in before["files"].values() for _, size in files)
        merged = merge_rows(self._read(before, before["files"]), source, keys)
        types = {f.name: f.dataType for f in merged.schema}
        changed = any(types[f.name] != f.dataType for f in StructType.fromJson(before["schema"]))
        if changed or not set(self.key) <= set(keys) or held > 4 * PART_BYTES * before["parts"]:
            return self.overwrite(merged, version, max(before["parts"], math.ceil(held / PART_BYTES)))
        part = self._part(before["key_types"], before["parts"])
        # At most one row for each part comes back.
        touched = {r[0] for r in source.select(part.alias(PART)).distinct().collect()} - {KEYLESS}
        new = self._write(merge_rows(self._read(before, touched), source, keys), part)
        files = before["files"] | new
        if KEYLESS in new:
            files[KEYLESS] = before["files"].get(KEYLESS, []) + new[KEYLESS]
        self._publish(version, before | {"schema": merged.schema.jsonValue(), "files": files})
        return self.read(version)

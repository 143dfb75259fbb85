"""Raw log files as numbered lines, the input of all log reports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import materialize, ship_package
from feedlens.sources.files import list_folder, open_store

BLOCK_BYTES = 64 << 20  # a task reads the lines that begin in one block
READ_BYTES = 4 << 20
_LINE_END = re.compile(rb"\r\n|\r|\n")


def lines_in_block(file, start: int, end: int, read_bytes: int = READ_BYTES) -> Iterator[list[bytes]]:
    """The lines that begin in bytes ``start`` to ``end`` of an open file, in lists; the last may go on beyond ``end``.

    Reading begins one byte early. The first line end from there closes a line of the block before.
    """
    position = max(start - 1, 0)
    file.seek(position)
    foreign, begun = start > 0, []
    while position < end or begun or foreign:
        data = file.read(read_bytes)
        while data.endswith(b"\r") and (more := file.read(1)):  # CR LF is one end
            data += more
        if not data:
            break
        lines, at = [], 0
        for match in _LINE_END.finditer(data):
            if not foreign and (begun or position + at < end):
                lines.append(b"".join([*begun, data[at:match.start()]]))
            foreign, begun, at = False, [], match.end()
            if position + at >= end:
                break
        else:
            if not foreign and at < len(data) and (begun or position + at < end):
                begun.append(data[at:])
            position += len(data)
            yield lines
            if foreign and position >= end:
                return  # no line begins in this block
            continue
        yield lines
        return
    if begun:
        yield [b"".join(begun)]


def _read_blocks(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in blocks:
        for path, start, end in zip(*[some[c].to_pylist() for c in ("path", "block", "end")]):
            store, inside = open_store(path)
            seq = 0
            with store.open_input_file(inside) as file:
                for lines in lines_in_block(file, start, end):
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * n, pa.string()), pa.array([start] * n, pa.int64()),
                         pa.array(range(seq, seq + n), pa.int64()),
                         pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())],
                        names=["path", "block", "seq", "line"])
                    seq += n


def number_lines(spark: SparkSession, files: list[tuple[str, int]], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log_id, line_no and line for each line of the files, given by path and size.

    A line ends at LF, CR or CR LF. Each invalid byte sequence becomes one U+FFFD; all else stays, a byte order mark
    too. Large files are read in blocks by several tasks. A line's number is its place in its block plus the lines of
    the blocks before it.
    """
    blocks = [(path, start, min(start + block_bytes, size)) for path, size in files for start in range(0, size, block_bytes)]
    ship_package(spark)
    tasks = max(1, min(len(blocks), 16 * spark.sparkContext.defaultParallelism))
    places = spark.createDataFrame(blocks, "path string, block long, end long").repartition(tasks)
    lines = materialize(places.mapInArrow(_read_blocks, "path string, block long, seq long, line string"), "log-lines")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    return lines.join(counts, ["path", "block"]).select(
        F.regexp_replace(name, r"\.log\z", "").alias("log_id"), (F.col("seq") + F.col("before") + 1).alias("line_no"), "line")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each line of every file in ``folder``, see ``number_lines``; log_id is the file name without ``.log``."""
    return number_lines(spark, [(path, size) for path, _, size, _ in list_folder(folder)])

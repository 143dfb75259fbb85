"""Pipe-separated report files.

``write_psv`` writes a DataFrame as text with a header line. In the default
``replace`` style every value is written as text, NULL as empty, and any '|'
inside a value becomes a space, so each line splits cleanly on '|'. The
``csv`` style instead uses the CSV writer with '|' as separator and quoting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def psv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: values joined by '|', NULL as empty, '|' made a space."""
    parts = [F.coalesce(F.replace(F.col(c).cast("string"), F.lit("|"), F.lit(" ")), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws("|", *parts).alias("line"))


def csv_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """One ``line`` per row in CSV form with ``sep``: values quoted when they need it."""
    cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    return df.select(F.to_csv(F.struct(*cols), {"sep": sep}).alias("line"))


def write_psv(df: DataFrame, path: str, style: str = "replace") -> int:
    """Write ``df`` to the new text file ``path``, pipe-separated with one header line; returns its number of rows.

    As many tasks as the data has partitions write part files beside it. The header is a one-row partition before the
    rows. The parts are then copied into one file byte by byte and removed. Rows are counted as they are written.
    ``style`` is ``replace`` (see the module notes) or ``csv`` (CSV quoting).
    """
    spark = df.sparkSession
    if style == "replace":
        header = "|".join(c.replace("|", " ") for c in df.columns)
        body = psv_lines(df)
    elif style == "csv":
        names = spark.createDataFrame([tuple(df.columns)], [f"_{i}" for i in range(len(df.columns))])
        header = csv_lines(names).first()["line"]
        body = csv_lines(df)
    else:
        raise ValueError(f"unknown style {style!r}")
    written = Observation()
    head = spark.createDataFrame([(header,)], "line string").coalesce(1)
    lines = head.union(body).observe(written, F.count(F.lit(1)).alias("lines"))
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    lines.write.text(parts)
    _join_parts(spark, parts, path)
    return written.get["lines"] - 1


def _join_parts(spark: SparkSession, parts: str, path: str) -> None:
    """Copy the part files of folder ``parts`` into the new file ``path`` in order of their names; drop the folder."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    source, target = hadoop.fs.Path(parts), hadoop.fs.Path(path)
    fs = source.getFileSystem(conf)
    out = fs.create(target, False)
    try:
        names = sorted(s.getPath().getName() for s in fs.listStatus(source))
        for name in names:
            if name.startswith("part-"):
                piece = fs.open(hadoop.fs.Path(source, name))
                try:
                    hadoop.io.IOUtils.copyBytes(piece, out, 1 << 20, False)
                finally:
                    piece.close()
    finally:
        out.close()
    fs.delete(source, True)


def read_lines(spark, path: str) -> DataFrame:
    """The written text files of a report folder as ``line`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")

"""Tables whose column types change from load to load, without loss of any value.

Each load is stored as it was delivered. Reading gives every column a type that holds the values of all loads, see
``common_type``, and takes each value there in one step: a whole number that later meets text reads ``12``, not
``12.00`` by way of a decimal. So no load is refused, and none makes stored files be written again.

Loads of equal types share a folder and are read together, so a read grows with the number of kinds, not of loads.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from feedlens.functions.types import common_type
from feedlens.sources.readers import hadoop_path


def append_as_delivered(load: DataFrame, root: str, number: int) -> None:
    """Add load ``number`` to the table at ``root``. A repeated load takes its own place.

    A column without a type holds NULL only and is left out. It shows in the table once a load gives it a type.
    """
    load = load.select(*[F.col(f"`{f.name}`") for f in load.schema if not isinstance(f.dataType, NullType)])
    kind = hashlib.sha256(load.schema.simpleString().lower().encode()).hexdigest()[:16]
    load.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{kind}/load-{number:09d}")


def _folders(spark: SparkSession, path: str) -> list[str]:
    where, fs = hadoop_path(spark, path)
    return sorted(s.getPath().toString() for s in (fs.listStatus(where) if fs.exists(where) else []) if s.isDirectory())


def read_widened(spark: SparkSession, root: str) -> DataFrame:
    """All rows of all loads. Columns come in the order in which loads brought them, and are matched without case."""
    kinds = [loads for kind in _folders(spark, root) if (loads := _folders(spark, kind))]
    parts = [spark.read.parquet(*loads) for loads in sorted(kinds, key=lambda x: x[0].rsplit("/", 1)[-1])]
    types: dict = {}
    for f in (f for part in parts for f in part.schema):
        name, known = types.get(f.name.lower(), (f.name, NullType()))
        types[f.name.lower()] = name, common_type(known, f.dataType)
    if not parts:
        return spark.createDataFrame([], StructType())

    def widened(part: DataFrame) -> DataFrame:
        there = {c.lower(): c for c in part.columns}
        return part.select(*[(F.col(f"`{there[key]}`") if key in there else F.lit(None)).cast(t).alias(name)
                             for key, (name, t) in types.items()])

    return reduce(DataFrame.union, map(widened, parts))

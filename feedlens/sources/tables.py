"""Access to the tables a job reads, stored as one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The tables of the feed ingestion and audit domain.
DOMAIN_TABLES = (
    "audit_log", "log_lines", "landing_files", "entity_rows", "lifecycle_messages",
    "engine_runs", "trade_feed", "recon_registry", "recon_history", "feed_config",
    "feed_rules", "recon_schedule",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A few rows at hand as a table.

    Spark turns a list of Python rows into a table in Python workers of another kind than those that run functions on
    Arrow data, and keeps both. An Arrow table needs none.
    """
    columns = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in columns])
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns.names, r)) for r in rows]), columns)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    CPU-heavy per-row work (regular expressions over log lines) then uses
    every core even when a table arrives as one unsplittable file; a scan that
    is already split widely is returned unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, root).audit_log`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def register_tables(spark: SparkSession, root: str, database: str,
                    names: tuple[str, ...] = DOMAIN_TABLES) -> None:
    """Register each table under ``root`` as an external Parquet table of ``database``.

    Only catalog metadata changes: a table registered before under the same
    name is dropped from the catalog (its files stay) and registered again at
    its current location.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        location = table_path(root, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{location}'")


COLUMN_DICTIONARY = StructType([
    StructField("owner", StringType()), StructField("table_name", StringType()),
    StructField("column_id", IntegerType()), StructField("column_name", StringType()),
    StructField("data_type", StringType())])


def table_columns(spark: SparkSession, database: str,
                  names: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Column dictionary of the listed tables of ``database``.

    One row per column: owner (the database), table name in lower case,
    1-based position, name as stored and the SQL type name as read. The rows
    come from catalog metadata (one row per column, never from table data),
    so building them on the driver is bounded by the schemas' width.
    """
    wanted = {n.lower() for n in names}
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary or t.name.lower() not in wanted:
            continue
        fields = spark.table(f"`{database}`.`{t.name}`").schema.fields
        rows += [(database, t.name.lower(), i, f.name, f.dataType.simpleString())
                 for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, COLUMN_DICTIONARY)

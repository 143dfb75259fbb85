"""Files that arrive in a watched folder, loaded exactly once, as a stream of notes about them.

Spark's file source remembers the names it has read. It never reads a file again that returns under its old name with
new content, and it leaves out names that begin with ``_`` or ``.``. Here every run first notes the files that it finds,
one row for each delivery, and streams these notes. The checkpoint then remembers deliveries instead of names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.session import ship_package
from feedlens.sources.delimited import read_delimited
from feedlens.sources.files import list_folder, move_once
from feedlens.sources.log_files import number_lines
from feedlens.sources.readers import SEPARATORS, hadoop_path
from feedlens.sources.tables import small_table
from feedlens.streaming.common import run_available

FILE = "path string, name string, size long, modified timestamp_ntz"
NOTE = f"delivery string, {FILE}"


class Arrivals:
    """Deliveries to ``folder``, with notes, checkpoint and loads under ``root``.

    With ``names_return``, a known name with another size or time is a new delivery; else each name counts once.
    A micro-batch holds ``files_at_once`` deliveries at most.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, names_return: bool, files_at_once: int = 1000):
        self.spark, self.folder, self.root = spark, folder, root.rstrip("/")
        self.names_return, self.files_at_once = names_return, files_at_once

    def read(self, kind: str, schema: str) -> DataFrame:
        """The rows under ``<root>/<kind>``, none if there is no such folder."""
        where, fs = hadoop_path(self.spark, f"{self.root}/{kind}")
        if not fs.exists(where):
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.root}/{kind}")

    def note_new(self, wanted: Callable[[str], bool] = lambda name: True) -> None:
        """Note the files whose names are wanted and that no note stands for. Notes of files moved away are closed."""
        found = small_table(self.spark, [f for f in list_folder(self.folder) if wanted(f[1])], FILE)
        known = self.read("notes", NOTE).join(self.read("moved", "delivery string"), "delivery", "left_anti")
        new = found.join(known, ["path", "size", "modified"] if self.names_return else ["path"], "left_anti").persist()
        if not new.isEmpty():
            (new.select(F.expr("uuid()").alias("delivery"), "*").coalesce(1).write.mode("append")
             .option("maxRecordsPerFile", self.files_at_once).parquet(f"{self.root}/notes"))
        new.unpersist()

    def load_new(self, load: Callable[[list[Row], str], None], name: str) -> None:
        """Call ``load`` with the files and the number of each micro-batch of notes, then record them as loaded.

        After a crash it is called again with the same files and number, unless they were recorded; so it should
        overwrite what it wrote under that number. A file that was replaced before its load has a note of its own.
        """
        where, fs = hadoop_path(self.spark, f"{self.root}/notes")
        if not fs.exists(where):
            return

        def take(notes: DataFrame, batch_id: int) -> None:
            record = f"{self.root}/loaded/{batch_id:09d}"
            where, fs = hadoop_path(self.spark, f"{record}/_SUCCESS")
            if fs.exists(where):
                return
            there = {(path, size, modified) for path, _, size, modified in list_folder(self.folder)}
            files = [n for n in notes.collect() if (n.path, n.size, n.modified) in there]
            if files:
                load(files, f"{batch_id:09d}")
            small_table(self.spark, files, NOTE).coalesce(1).write.mode("overwrite").parquet(record)

        notes = self.spark.readStream.schema(NOTE).option("maxFilesPerTrigger", 1).parquet(f"{self.root}/notes")
        run_available(self.spark, lambda: notes.writeStream.queryName(name).foreachBatch(take).trigger(availableNow=True)
                      .option("checkpointLocation", f"{self.root}/checkpoint").start())


def stream_log_lines(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Append the lines of new log files in ``folder`` to a table under ``root``, and return the table.

    Each file is numbered from 1 and read once; its lines are those that ``read_log_lines`` gives.
    """
    def load(files: list[Row], number: str) -> None:
        number_lines(spark, [(f.path, f.size) for f in files]).write.mode("overwrite").parquet(f"{root}/lines/{number}")

    arrivals = Arrivals(spark, folder, root, names_return=False)
    arrivals.note_new()
    arrivals.load_new(load, "log_lines")
    return arrivals.read("lines", "log_id string, line_no long, line string")


class ArchivedFeeds:
    """Delimited files that keep arriving under the names of their tables, and move to an archive once loaded.

    ``tables`` gives the columns of each table. A file belongs to the table named like it without extension; others stay
    where they are. The rows of all deliveries carry their ``delivery``. A loaded file lies in
    ``<archive>/<table>/<delivery>/<name>``, so no archived file replaces another.
    """

    def __init__(self, spark: SparkSession, landing: str, archive: str, tables: Mapping[str, str], root: str):
        self.spark, self.archive, self.root = spark, archive.rstrip("/"), root.rstrip("/")
        self.tables = {t: StructType.fromDDL(columns) for t, columns in tables.items()}
        self.arrivals = Arrivals(spark, landing, root, names_return=True)

    def run(self) -> None:
        """Load and archive what has arrived. Files that an earlier run loaded but did not move are moved first."""
        self._archive_loaded()
        self.arrivals.note_new(lambda name: name.rpartition(".")[0] in self.tables)
        self.arrivals.load_new(self._load, "archived_feeds")
        self._archive_loaded()

    def table(self, name: str) -> DataFrame:
        return self.arrivals.read(f"tables/{name}", f"{_ddl(self.tables[name])}, delivery string")

    def deliveries(self) -> DataFrame:
        """delivery, table_name, name, modified and archive_path of every loaded file."""
        table = F.regexp_replace("name", r"\.[^.]*\z", "")
        return self.arrivals.read("loaded", NOTE).select(
            "delivery", table.alias("table_name"), "name", "modified", "path",
            F.concat_ws("/", F.lit(self.archive), table, "delivery", "name").alias("archive_path"))

    def _load(self, files: list[Row], number: str) -> None:
        for extension in sorted({f.name.rpartition(".")[2] for f in files}):
            some = [f for f in files if f.name.endswith(f".{extension}")]
            rows = read_delimited(self.spark, [f.path for f in some], SEPARATORS.get(extension, ","))
            have = {c.lower(): c for c in rows.columns}
            for f in some:
                columns = [(F.col(f"`{have[c.name.lower()]}`") if c.name.lower() in have else F.lit(None))
                           .try_cast(c.dataType).alias(c.name) for c in self.tables[f.name.rpartition(".")[0]]]
                (rows.filter(F.col("_metadata.file_name") == f.name).select(*columns, F.lit(f.delivery).alias("delivery"))
                 .write.mode("overwrite").parquet(f"{self.root}/tables/{f.name.rpartition('.')[0]}/{number}-{extension}"))

    def _archive_loaded(self) -> None:
        moved = self.arrivals.read("moved", "delivery string")
        due = self.deliveries().join(moved, "delivery", "left_anti").select("delivery", "path", "archive_path")
        if not due.isEmpty():
            ship_package(self.spark)
            (due.mapInPandas(lambda batches: (move_once(b) for b in batches), "delivery string")
             .write.mode("append").parquet(f"{self.root}/moved"))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

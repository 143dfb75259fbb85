"""Streaming jobs over the table folder: each table is read as a file
stream, processed with ``trigger(availableNow=True)`` and checkpointed under
the session's checkpoint root; the job returns the resulting table.

``files_per_batch`` splits a table of many files into micro-batches. With the
``work`` folder of an earlier run, a job goes on where that run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.logs import file_events, parsed_lines
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table
from feedlens.streaming import entities as EN
from feedlens.streaming import lifecycle as LC
from feedlens.streaming import volume as VO
from feedlens.streaming.common import BatchLog, progress_table, run_available, table_stream


def stream_lifecycle_events(spark: SparkSession, tables_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Lifecycle messages landed as a table with parsed attributes and broker metadata."""
    work = work or new_work_dir(spark, "lifecycle-events")
    messages = table_stream(spark, tables_dir, "lifecycle_messages", files_per_batch)
    batches = run_available(spark, lambda: LC.stream_lifecycle(messages, f"{work}/table", f"{work}/checkpoint"))
    progress_table(spark, {"lifecycle_events": batches}).write.mode("append").parquet(f"{work}/progress")
    return spark.read.schema(LC.LANDED).parquet(f"{work}/table").select(*LC.PARSED_COLUMNS)


def lifecycle_latest(spark: SparkSession, tables_dir: str, work: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Latest lifecycle record per recon and business date, kept current from the stream."""
    work = work or new_work_dir(spark, "lifecycle-latest")
    messages = table_stream(spark, tables_dir, "lifecycle_messages", files_per_batch)
    run_available(spark, lambda: LC.stream_latest_lifecycle(messages, f"{work}/state", f"{work}/checkpoint"))
    latest = LC.latest_table(spark, f"{work}/state").read()
    if latest is None:
        return spark.createDataFrame([], "recon_id string, cob_date string, run_date string, "
                                         "processed_at timestamp_ntz, topic string, partition int, "
                                         "offset bigint, record_count bigint")
    return latest.select("recon_id", "cob_date", "run_date", "processed_at", "topic", "partition",
                         "offset", "record_count")


def _upsert_entities(spark: SparkSession, tables_dir: str, work: str, batches_at_once: int,
                     log: BatchLog | None = None) -> list[tuple]:
    """Lay out the entity rows by arrival batch, unless an earlier run did, and stream them."""
    arrivals = f"{work}/arrivals"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{arrivals}/_SUCCESS")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        EN.arrival_batches(read_table(spark, tables_dir, "entity_rows"), arrivals)
    rows = (spark.readStream.schema(spark.read.parquet(arrivals).schema)
            .option("maxFilesPerTrigger", batches_at_once).parquet(arrivals))
    return run_available(spark, lambda: EN.stream_entity_upsert(rows, f"{work}/table", f"{work}/quarantine",
                                                                f"{work}/checkpoint", log=log))


def stream_entity_upsert(spark: SparkSession, tables_dir: str, work: str | None = None,
                         batches_at_once: int = 32) -> DataFrame:
    """Entity rows streamed in arrival batches, validated and merged by entity_id.

    A micro-batch takes the files of ``batches_at_once`` arrival batches; where many small ones share a file, it takes more.
    """
    work = work or new_work_dir(spark, "entity-upsert")
    _upsert_entities(spark, tables_dir, work, batches_at_once)
    latest = EN.entity_table(spark, f"{work}/table").read()
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in EN.ENTITY_COLUMNS))
    return latest.select(*EN.ENTITY_COLUMNS)


def stream_run_volume(spark: SparkSession, tables_dir: str, work: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Per-run load volume from the audit rows as a stream."""
    work = work or new_work_dir(spark, "run-volume")
    audit = table_stream(spark, tables_dir, "audit_log", files_per_batch)
    run_available(spark, lambda: VO.stream_run_volume(audit, f"{work}/state", f"{work}/checkpoint"))
    out = VO.current_run_volume(spark, f"{work}/state")
    if out is None:
        return spark.createDataFrame([], "spark_application_id string, dpp_file_load_rows bigint, "
                                         "distinct_recon_count bigint, total_record_count bigint, "
                                         "first_dpp_time timestamp_ntz, last_dpp_time timestamp_ntz")
    return out


def stream_log_file_events(spark: SparkSession, tables_dir: str, work: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Log lines as a stream turned into an appended table of file events."""
    work = work or new_work_dir(spark, "log-file-events")
    events = file_events(parsed_lines(table_stream(spark, tables_dir, "log_lines", files_per_batch)))
    run_available(spark, lambda: EN.stream_append(events, f"{work}/table", f"{work}/checkpoint",
                                                  name="log_file_events"))
    return spark.read.schema(events.schema).parquet(f"{work}/table")


def stream_progress(spark: SparkSession, tables_dir: str, work: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Accepted and rejected rows and the duration of each micro-batch of the entity and lifecycle streams.

    With the ``work`` folder of earlier runs, their micro-batches are reported too.
    """
    work = work or new_work_dir(spark, "stream-progress")
    log = BatchLog(spark, f"{work}/progress")
    entities = _upsert_entities(spark, tables_dir, f"{work}/entities", files_per_batch or 32, log)
    messages = table_stream(spark, tables_dir, "lifecycle_messages", files_per_batch)
    lifecycle = run_available(spark, lambda: LC.stream_lifecycle(messages, f"{work}/lifecycle",
                                                                 f"{work}/lifecycle-checkpoint", log=log))
    log.add_durations({"entity_upsert": entities, "lifecycle_events": lifecycle})
    return log.read()

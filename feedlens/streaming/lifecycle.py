"""Recon lifecycle messages from the broker: parse, land, and keep the latest per day.

A lifecycle record is a broker message (Kafka source schema: key, value,
topic, partition, offset, timestamp, timestampType) whose value is a JSON
object with ``recon_id``, ``cob_date``, ``run_date`` and ``processed_at``
(epoch milliseconds). The same transforms serve a batch DataFrame and a
streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.streaming.common import BatchLog, MergedTable

_FIELDS = "recon_id:string,cob_date:string,run_date:string,processed_at:string"

LANDED = ("recon_id string, cob_date string, run_date string, processed_at timestamp_ntz, payload string, "
          "topic string, partition int, offset bigint, kafka_timestamp timestamp_ntz, ingested_at timestamp_ntz")

PARSED_COLUMNS = ("recon_id", "cob_date", "run_date", "processed_at", "payload", "topic",
                  "partition", "offset", "kafka_timestamp")


def parse_lifecycle_events(messages: DataFrame) -> DataFrame:
    """Business attributes, the whole payload and broker metadata, one row per record.

    A malformed or non-object payload keeps its text with NULL attributes.
    """
    payload = F.col("value").cast("string")
    # The JSON reader stops at the end of the first value. Put into an array, the text must be one value whole.
    values = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<struct<{_FIELDS}>>")
    parsed = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    millis = parsed["processed_at"].try_cast("bigint")
    return messages.select(
        parsed["recon_id"].alias("recon_id"),
        parsed["cob_date"].alias("cob_date"),
        parsed["run_date"].alias("run_date"),
        F.timestamp_millis(millis).cast("timestamp_ntz").alias("processed_at"),
        payload.alias("payload"),
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_timestamp"),
    )


def with_broker_metadata(parsed: DataFrame, now=None) -> DataFrame:
    """Adds the ingestion time (``now`` if given, else the current time)."""
    ts = F.lit(now).cast("timestamp_ntz") if now is not None else F.current_timestamp().cast("timestamp_ntz")
    return parsed.withColumn("ingested_at", ts)


def latest_lifecycle(parsed: DataFrame) -> DataFrame:
    """Latest record per (recon_id, cob_date) with the count of all its records.

    Latest: greatest processed_at (NULL lowest), then broker time, topic,
    partition, offset. One aggregate; the result does not depend on batch
    boundaries, so it can be recomputed per key as new records arrive.
    """
    rows = parsed.filter(F.col("recon_id").isNotNull() & F.col("cob_date").isNotNull())
    key = F.struct("processed_at", "kafka_timestamp", "topic", "partition", "offset")
    agg = rows.groupBy("recon_id", "cob_date").agg(
        F.max_by(F.struct("run_date", "processed_at", "topic", "partition", "offset"), key).alias("r"),
        F.count(F.lit(1)).alias("record_count"))
    return agg.select("recon_id", "cob_date", F.col("r.run_date").alias("run_date"),
                      F.col("r.processed_at").alias("processed_at"), F.col("r.topic").alias("topic"),
                      F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
                      "record_count")


# ------------------------------------------------------------------ streams

def stream_lifecycle(stream: DataFrame, table_root: str, checkpoint: str, now=None,
                     name: str = "lifecycle_events", log: BatchLog | None = None):
    """Land parsed lifecycle records: one Parquet partition per micro-batch.

    Each batch overwrites its own ``batch_id=<n>`` partition, so a replayed
    batch replaces what it wrote before; empty batches write nothing.
    ``log`` is told the rows of each batch; records without a recon and a
    business date land like all others, but count as rejected there, since no
    later step can use them.
    Returns the started query (``trigger(availableNow=True)``).
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = with_broker_metadata(parse_lifecycle_events(batch), now)
            seen = Observation()
            usable = F.col("recon_id").isNotNull() & F.col("cob_date").isNotNull()
            rows = rows.observe(seen, F.count_if(usable).alias("accepted"), F.count_if(~usable).alias("rejected"))
            rows.write.mode("overwrite").parquet(f"{table_root}/batch_id={batch_id}")
            if log:
                log.note(name, batch_id, seen.get["accepted"], seen.get["rejected"])
        finally:
            batch.unpersist()

    return (stream.writeStream.queryName(name).foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _combine_latest(rows: DataFrame) -> DataFrame:
    key = F.struct("processed_at", "kafka_timestamp", "topic", "partition", "offset")
    agg = rows.groupBy("recon_id", "cob_date").agg(
        F.max_by(F.struct("run_date", "processed_at", "kafka_timestamp", "topic", "partition",
                          "offset"), key).alias("r"),
        F.sum("record_count").cast("bigint").alias("record_count"))
    return agg.select("recon_id", "cob_date", "r.run_date", "r.processed_at", "r.kafka_timestamp",
                      "r.topic", "r.partition", "r.offset", "record_count")


def latest_table(spark: SparkSession, state_root: str) -> MergedTable:
    return MergedTable(spark, state_root, _combine_latest)


def stream_latest_lifecycle(stream: DataFrame, state_root: str, checkpoint: str,
                            name: str = "lifecycle_latest"):
    """Keep the latest record per (recon_id, cob_date) in a state table.

    Each micro-batch adds its records, reduced by key (latest by processed_at, broker time, topic, partition, offset;
    counts add up). The table equals the result over all records at once, whatever the batch boundaries.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = (parse_lifecycle_events(batch)
                  .filter(F.col("recon_id").isNotNull() & F.col("cob_date").isNotNull())
                  .withColumn("record_count", F.lit(1).cast("bigint")))
        latest_table(batch.sparkSession, state_root).add(parsed, batch_id)

    return (stream.writeStream.queryName(name).foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

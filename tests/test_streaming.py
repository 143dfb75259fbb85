"""Streaming jobs: results equal the batch definition, and reruns add nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from oracle import diff
from pyspark.sql import functions as F

from feedlens.plans import audit_reports
from feedlens.plans.reference_sql import reference_sql
from feedlens.session import new_work_dir
from feedlens.streaming import jobs as SJ


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recon_day_health_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    problem = diff(audit_reports.recon_day_health(spark, tables), reference_sql("recon_day_health"),
                   tables)
    assert problem is None, problem


def test_lifecycle_restart_adds_nothing(spark, sf0001):
    work = new_work_dir(spark, "restart-test")
    first = SJ.stream_lifecycle_events(spark, sf0001, work=work).count()
    second = SJ.stream_lifecycle_events(spark, sf0001, work=work).count()
    assert first == second > 0


def test_progress_has_batches(spark, sf0001):
    rows = SJ.stream_progress(spark, sf0001).collect()
    assert {r.stream for r in rows} == {"entity_upsert", "lifecycle_events"}
    assert all(r.input_rows > 0 and r.duration_ms > 0 for r in rows)


def test_accepted_and_rejected_rows_of_every_batch_outlive_a_restart(spark, sf0001, tmp_path):
    for table in ("entity_rows", "lifecycle_messages"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    # One more message, made up for the test, that is no JSON.
    messages = spark.read.parquet(f"{sf0001}/lifecycle_messages.parquet")
    work = new_work_dir(spark, "progress-test")
    first = {(r.stream, r.batch_id): r for r in SJ.stream_progress(spark, str(tmp_path), work, 1).collect()}
    broken = messages.limit(1).withColumn("value", F.lit("{not json").cast(messages.schema["value"].dataType))
    broken.write.mode("append").parquet(f"{tmp_path}/lifecycle_messages.parquet")
    second = {(r.stream, r.batch_id): r for r in SJ.stream_progress(spark, str(tmp_path), work, 1).collect()}
    (new,) = second.keys() - first.keys()
    assert all(second[k] == first[k] for k in first)
    assert new[0] == "lifecycle_events" and (second[new].accepted_rows, second[new].rejected_rows) == (0, 1)

    entities = spark.read.parquet(f"{sf0001}/entity_rows.parquet")
    bad = entities.groupBy("batch_no").agg(F.count_if(F.expr("entity_id is null or entity_id = ''")).alias("bad"),
                                           F.count(F.lit(1)).alias("n")).filter("bad > 0").agg(F.sum("n")).first()[0]
    ours = [r for r in second.values() if r.stream == "entity_upsert"]
    assert len(ours) > 1 and sum(r.rejected_rows for r in ours) == (bad or 0)
    assert sum(r.input_rows for r in ours) == entities.count()


def test_many_small_arrival_batches_share_micro_batches(spark, sf0001, tmp_path):
    # Batch n holds two rows; every tenth has one without a key and is rejected whole.
    rows = spark.range(1200).selectExpr(
        "id div 2 + 1 as batch_no", "concat('f', id div 2) as source_file", "if(id % 20 = 0, null, concat('E', id)) as entity_id",
        "'n' as entity_name", "'c' as entity_code", "'2026-01-01' as as_of_date", "'2026-01-01' as event_time")
    rows.write.parquet(f"{tmp_path}/entity_rows.parquet")
    spark.read.parquet(f"{sf0001}/lifecycle_messages.parquet").write.parquet(f"{tmp_path}/lifecycle_messages.parquet")
    got = [r for r in SJ.stream_progress(spark, str(tmp_path)).collect() if r.stream == "entity_upsert"]
    assert 1 < len(got) <= 5  # 600 arrival batches, not one file each
    assert (sum(r.accepted_rows for r in got), sum(r.rejected_rows for r in got)) == (1080, 120)


def test_a_hundred_arrival_batches_take_two_merges(spark, tmp_path):
    # Batch n holds two entities; entity 0 comes in every batch, so the last one names it.
    rows = spark.range(200).selectExpr(
        "id div 2 as batch_no", "'f' as source_file", "concat('E', if(id % 2 = 0, 0, id)) as entity_id",
        "cast(id div 2 as string) as entity_name", "'c' as entity_code", "'d' as as_of_date", "'t' as event_time")
    rows.write.parquet(f"{tmp_path}/entity_rows.parquet")
    work = new_work_dir(spark, "merges-test")
    names = {r.entity_id: r.entity_name for r in SJ.stream_entity_upsert(spark, str(tmp_path), work).collect()}
    assert len(names) == 101 and names["E0"] == "99"
    assert len(list(Path(work.removeprefix("file:")).glob("table/v*"))) == 2

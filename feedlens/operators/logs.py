"""Log analytics over many loader logs: events, file timelines and summaries.

Input is ``lines(log_id, line_no, line)``, one row per log line with line
numbers from 1 in file order. Every grouping and join is keyed by ``log_id``
first, so many logs are processed in parallel; within a log, ordered work
(running counts) is split further by time buckets so one very large log is
not handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import logs as LF
from feedlens.session import materialize

DEFAULT_YEAR = 2026
MAX_RAW = 2000


def log_timestamps(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    """First timestamp per line, as written and parsed."""
    raw = LF.timestamp_text("line")
    return lines.select("log_id", "line_no", raw.alias("ts_raw"),
                        LF.parse_log_timestamp(raw, default_year).alias("ts"))


def log_context(lines: DataFrame) -> DataFrame:
    """Worker thread and first application id per line."""
    return lines.select("log_id", "line_no", LF.thread("line").alias("thread"),
                        LF.run_id("line").alias("run_id"))


def log_file_refs(lines: DataFrame) -> DataFrame:
    """Data file, and source and target paths for move lines, per line."""
    return lines.select("log_id", "line_no", LF.file_refs("line").alias("r")).select(
        "log_id", "line_no", "r.file_name", "r.source_path", "r.target_path")


def log_labels(lines: DataFrame) -> DataFrame:
    """Every matching event label per line, in rule order."""
    return lines.select("log_id", "line_no", LF.event_labels("line").alias("labels"))


# The fields ``parsed_lines`` adds to each line.
PARSED_FIELDS = ("ts_raw", "ts", "thread", "run_id", "file_name", "source_path", "target_path",
                 "labels")


def parsed_lines(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    """All per-line fields in one projection.

    Lines that already carry the fields (a staged parse shared by several
    reports) are returned unchanged, so each operator can take either form.

    The fields are emitted through a one-row ``inline``. Filters cannot be
    pushed below a generator, so a later filter on a field (labels, file name)
    reads the computed value; pushed below the projection instead, it would
    run the file and label patterns a second time for every line.
    """
    if set(PARSED_FIELDS) <= set(lines.columns):
        return lines
    parsed = LF.line_fields(lines, default_year)
    return parsed.select(*lines.columns, F.inline(F.array(F.struct(*PARSED_FIELDS))))


def relevant_events(parsed: DataFrame, max_raw: int = MAX_RAW) -> DataFrame:
    """Lines with a label or a file, with joined labels and a shortened raw text."""
    rel = parsed.filter((F.size("labels") > 0) | F.col("file_name").isNotNull())
    return rel.select("log_id", "line_no", "ts", "thread", "run_id", "file_name",
                      F.array_join("labels", ",").alias("labels"),
                      F.substring("line", 1, max_raw).alias("raw"), F.col("labels").alias("_labels"))


def log_relevant_events(lines: DataFrame, default_year: int | None = DEFAULT_YEAR,
                        max_raw: int = MAX_RAW) -> DataFrame:
    return relevant_events(parsed_lines(lines, default_year), max_raw).drop("_labels")


def _events_with_label(lines: DataFrame, label: str, default_year, max_raw) -> DataFrame:
    rel = relevant_events(parsed_lines(lines, default_year), max_raw)
    return rel.filter(F.array_contains("_labels", label)).select(
        "log_id", "line_no", "ts", "thread", "file_name", "labels", "raw")


def log_job_events(lines: DataFrame, default_year: int | None = DEFAULT_YEAR,
                   max_raw: int = MAX_RAW) -> DataFrame:
    """Spark job and stage lines."""
    return _events_with_label(lines, "SPARK_JOB_EVENT", default_year, max_raw)


def log_write_events(lines: DataFrame, default_year: int | None = DEFAULT_YEAR,
                     max_raw: int = MAX_RAW) -> DataFrame:
    """Parquet write and commit lines."""
    return _events_with_label(lines, "PARQUET_WRITE", default_year, max_raw)


def file_events(parsed: DataFrame) -> DataFrame:
    """One row per label of each line naming a file; FILE_RELATED_UNKNOWN if unlabelled."""
    rows = parsed.filter(F.col("file_name").isNotNull())
    rows = rows.select("log_id", "line_no", "file_name",
                       F.explode_outer("labels").alias("event_type"), "ts", "thread")
    return rows.withColumn("event_type",
                           F.coalesce("event_type", F.lit("FILE_RELATED_UNKNOWN")))


def log_file_events(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    return file_events(parsed_lines(lines, default_year))


# ------------------------------------------------------------ intervals

def count_points_in_intervals(intervals: DataFrame, points: DataFrame, part: list[str],
                              keys: list[str], bucket_unit: str = "minute") -> DataFrame:
    """For each interval, the number of points with start <= t <= end in the same partition.

    ``intervals`` has ``part + keys + [start, end]``; ``points`` has ``part + [t]``.
    A sweep: start markers, points and end markers are ordered by time with
    start < point < end on ties; a running count of points at the end marker
    minus the one at the start marker is the answer. The running count is
    computed within (part, time bucket) windows plus a per-bucket offset, so
    no single task has to hold a whole partition key. Intervals with a NULL or
    reversed bound count 0.
    """
    valid = intervals.filter(F.col("start").isNotNull() & F.col("end").isNotNull()
                             & (F.col("start") <= F.col("end")))
    key_struct = F.struct(*[F.col(k) for k in keys])
    null_key = F.lit(None).cast(valid.select(key_struct.alias("k")).schema["k"].dataType)
    starts = valid.select(*part, F.col("start").alias("t"), F.lit(0).alias("kind"),
                          key_struct.alias("k"))
    ends = valid.select(*part, F.col("end").alias("t"), F.lit(2).alias("kind"),
                        key_struct.alias("k"))
    pts = points.filter(F.col("t").isNotNull()).select(*part, "t", F.lit(1).alias("kind"),
                                                       null_key.alias("k"))
    sweep = starts.unionByName(ends).unionByName(pts).withColumn(
        "_b", F.date_trunc(bucket_unit, "t"))
    w = (Window.partitionBy(*part, "_b").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sweep = sweep.withColumn("_run", F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(w))
    # Every bucket that holds a marker needs its offset, also one without points.
    offsets = sweep.groupBy(*part, "_b").agg(F.count_if(F.col("kind") == 1).alias("count"))
    wb = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(*part, "_b", F.coalesce(F.sum("count").over(wb), F.lit(0)).alias("_off"))
    marks = (sweep.filter(F.col("kind") != 1)
             .join(offsets, on=[*part, "_b"])
             .withColumn("_total", F.col("_run") + F.col("_off")))
    counted = marks.groupBy(*part, "k").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("_total")))
         - F.max(F.when(F.col("kind") == 0, F.col("_total")))).cast("bigint").alias("n"))
    counted = counted.select(*part, *[F.col("k")[c].alias(c) for c in keys], "n")
    return (intervals.select(*part, *keys)
            .join(counted, on=[*part, *keys], how="left")
            .withColumn("n", F.coalesce("n", F.lit(0).cast("bigint"))))


def file_intervals(events: DataFrame) -> DataFrame:
    """Start and completion time per (log_id, file_name) from its file events.

    Start: least time of its start events, else of all its events. Completion:
    over its completion-type events (else all events), NULL if any of them has
    no time, else the greatest time.
    """
    is_start = F.col("event_type") == "FILE_PROCESSING_START"
    is_comp = F.col("event_type").isin(*LF.COMPLETION_LABELS)
    agg = events.groupBy("log_id", "file_name").agg(
        F.min(F.when(is_start, F.col("ts"))).alias("_s_start"),
        F.count_if(is_start).alias("_n_start"),
        F.min("ts").alias("_s_any"),
        F.max(F.when(is_comp, F.col("ts"))).alias("_c_max"),
        F.count_if(is_comp).alias("_n_comp"),
        F.count_if(is_comp & F.col("ts").isNull()).alias("_c_nulls"),
        F.max("ts").alias("_a_max"),
        F.count_if(F.col("ts").isNull()).alias("_a_nulls"))
    start = F.when(F.col("_n_start") > 0, F.col("_s_start")).otherwise(F.col("_s_any"))
    end = F.when(F.col("_n_comp") > 0,
                 F.when(F.col("_c_nulls") > 0, F.lit(None)).otherwise(F.col("_c_max"))) \
        .otherwise(F.when(F.col("_a_nulls") > 0, F.lit(None)).otherwise(F.col("_a_max")))
    return agg.select("log_id", "file_name", start.alias("start"), end.alias("end"))


def event_lines(parsed: DataFrame) -> DataFrame:
    """The lines that carry a file or a job event, without the raw text, computed once.

    Jobs that derive several branches (file events, job points) from these
    rows read one written copy, so the regular expressions run once per line.
    """
    keep = F.col("file_name").isNotNull() | F.array_contains("labels", "SPARK_JOB_EVENT")
    return materialize(parsed.filter(keep).select("log_id", "line_no", "ts", "thread", "file_name",
                                                  "labels"), "event-lines")


def count_in_intervals(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Per file of a log, job-scheduler lines whose time is between its start and completion."""
    parsed = event_lines(parsed_lines(lines, default_year))
    intervals = file_intervals(file_events(parsed))
    points = (parsed.filter(F.array_contains("labels", "SPARK_JOB_EVENT"))
              .select("log_id", F.col("ts").alias("t")))
    return (count_points_in_intervals(intervals, points, ["log_id"], ["file_name"])
            .withColumnRenamed("n", "job_lines"))


# ------------------------------------------------------------- timeline

def _minutes_3(start: Column, end: Column) -> Column:
    """Minutes from start to end to 3 places, half away from zero; NULL if a side is NULL."""
    us = F.timestamp_diff("MICROSECOND", start, end)
    scaled = F.floor((F.abs(us) * 2000 + 60_000_000) / 120_000_000)
    return (F.signum(us) * scaled / 1000.0).cast("double")


def file_timeline(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Per (log, file): status, ten milestones, five durations, threads, counts, line numbers.

    Events order by (time with NULL last, line number). One aggregate per
    (log_id, file_name) with conditional min_by/max_by over that order, joined
    to the per-file job-line count of ``count_in_intervals``.
    """
    parsed = event_lines(parsed_lines(lines, default_year))
    ev = file_events(parsed)
    order = F.struct(F.col("ts").isNull().alias("n"), F.col("ts").alias("t"),
                     F.col("line_no").alias("l"))
    val = F.struct(F.col("ts").alias("ts"), F.col("line_no").alias("line_no"))
    et = F.col("event_type")

    def first(label):
        return F.min_by(F.when(et == label, val), F.when(et == label, order))

    def last(label):
        return F.max_by(F.when(et == label, val), F.when(et == label, order))

    is_comp = et.isin(*LF.COMPLETION_LABELS)
    agg = ev.groupBy("log_id", "file_name").agg(
        F.min_by(val, order).alias("first_any"),
        F.max_by(val, order).alias("last_any"),
        first("FILE_PROCESSING_START").alias("start_ev"),
        first("DATAFRAME_INIT").alias("df_ev"),
        first("FILTER_DMW_COMPLETED").alias("filter_ev"),
        first("PARQUET_WRITE").alias("pq_first"),
        last("PARQUET_WRITE").alias("pq_last"),
        first("HDFS_RENAME_MOVE_ARCHIVE").alias("ar_first"),
        last("HDFS_RENAME_MOVE_ARCHIVE").alias("ar_last"),
        last("KAFKA_AUDIT_SUCCESS").alias("kafka_ev"),
        F.count_if(et == "FAILURE_ERROR").alias("_fails"),
        F.max_by(F.when(is_comp, val), F.when(is_comp, order)).alias("comp_ev"),
        F.sort_array(F.collect_set("thread")).alias("_threads"),
        F.count(F.lit(1)).alias("file_event_count"),
        F.count_if(et == "PARQUET_WRITE").alias("parquet_write_event_count"),
        F.count_if(et == "SPARK_JOB_EVENT").alias("spark_job_event_count_with_file_name"),
        F.count_if(et == "HDFS_RENAME_MOVE_ARCHIVE").alias("archive_move_event_count"),
        F.count_if(is_comp).alias("completion_event_count"))
    start_ts = F.coalesce(F.col("start_ev"), F.col("first_any"))["ts"]
    comp_ts = F.coalesce(F.col("comp_ev"), F.col("last_any"))["ts"]
    status = (F.when(F.col("_fails") > 0, "FAILED_OR_ERROR_SEEN")
              .when(F.col("kafka_ev").isNotNull(), "SUCCESS_AUDIT_SEEN")
              .otherwise("COMPLETION_SEEN"))
    out = agg.select(
        "log_id", "file_name", status.alias("status_inferred"),
        F.col("first_any.ts").alias("first_seen_time"),
        start_ts.alias("processing_start_time"),
        F.col("df_ev.ts").alias("dataframe_init_time"),
        F.col("filter_ev.ts").alias("filter_dmw_completed_time"),
        F.col("pq_first.ts").alias("parquet_write_first_time"),
        F.col("pq_last.ts").alias("parquet_write_last_time"),
        F.col("ar_first.ts").alias("archive_first_time"),
        F.col("ar_last.ts").alias("archive_last_time"),
        F.col("kafka_ev.ts").alias("kafka_success_time"),
        comp_ts.alias("completion_time"),
        _minutes_3(start_ts, comp_ts).alias("total_duration_minutes_start_to_completion"),
        _minutes_3(start_ts, F.col("filter_ev.ts")).alias("duration_minutes_start_to_filter_done"),
        _minutes_3(F.col("filter_ev.ts"), F.col("kafka_ev.ts"))
        .alias("duration_minutes_filter_done_to_kafka_success"),
        _minutes_3(F.col("ar_first.ts"), F.col("ar_last.ts"))
        .alias("duration_minutes_archive_start_to_archive_end"),
        _minutes_3(F.col("pq_first.ts"), F.col("pq_last.ts"))
        .alias("duration_minutes_parquet_first_to_last"),
        F.array_join("_threads", ",").alias("thread_names"),
        F.size("_threads").cast("bigint").alias("thread_count_seen"),
        "file_event_count", "parquet_write_event_count", "spark_job_event_count_with_file_name",
        "archive_move_event_count", "completion_event_count",
        F.col("first_any.line_no").alias("first_line_no"),
        F.col("last_any.line_no").alias("last_line_no"))
    points = (parsed.filter(F.array_contains("labels", "SPARK_JOB_EVENT"))
              .select("log_id", F.col("ts").alias("t")))
    jobs = count_points_in_intervals(file_intervals(ev), points, ["log_id"], ["file_name"])
    # The chosen start and completion events' times equal the interval bounds above.
    out = out.join(jobs.withColumnRenamed("n", "spark_events_between_start_completion"),
                   on=["log_id", "file_name"], how="left")
    cols = [c for c in out.columns if c not in ("first_line_no", "last_line_no",
                                                 "spark_events_between_start_completion")]
    idx = cols.index("duration_minutes_parquet_first_to_last") + 1
    cols = cols[:idx] + ["spark_events_between_start_completion"] + cols[idx:]
    return out.select(*cols, "first_line_no", "last_line_no").orderBy(
        "log_id", F.coalesce("processing_start_time", "first_seen_time").asc_nulls_last(),
        "file_name")


# -------------------------------------------------------------- summary

SUMMARY_METRICS = ("input_log_file", "total_log_lines_read", "distinct_files_seen",
                   "distinct_threads_seen", "spark_event_lines", "parquet_write_event_lines",
                   "relevant_event_lines")


def log_summary(lines: DataFrame, default_year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Seven metric/value rows per log."""
    p = parsed_lines(lines, default_year)
    relevant = (F.size("labels") > 0) | F.col("file_name").isNotNull()
    agg = p.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("total_log_lines_read"),
        F.count_distinct(F.when(relevant, F.col("file_name"))).alias("distinct_files_seen"),
        F.count_distinct(F.when(relevant, F.col("thread"))).alias("distinct_threads_seen"),
        F.count_if(F.array_contains("labels", "SPARK_JOB_EVENT")).alias("spark_event_lines"),
        F.count_if(F.array_contains("labels", "PARQUET_WRITE")).alias("parquet_write_event_lines"),
        F.count_if(relevant).alias("relevant_event_lines"))
    agg = agg.withColumn("input_log_file", F.col("log_id"))
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
        for m in SUMMARY_METRICS]))
    return agg.select("log_id", stack.alias("mv")).select("log_id", "mv.metric", "mv.value")


def thread_usage(lines: DataFrame) -> DataFrame:
    """File-start lines per thread token: the second field between runs of white space, as written."""
    starts = lines.filter(F.lower("line").contains("processing file name"))
    fields = F.split(F.regexp_replace("line", r"^\s+", ""), r"\s+")  # tabs and vertical tabs, line and page breaks too
    token = F.coalesce(F.get(fields, 1), F.lit(""))
    return starts.groupBy("log_id", token.alias("thread")).agg(
        F.count(F.lit(1)).alias("processing_log_count"))

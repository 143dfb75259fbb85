"""Keyword reports over loader logs: one first-match label per line.

Each report is a *preset* of one operator: a case-insensitive keyword
prefilter, an ordered chain of (label, rule) pairs whose last label is the
default, and optional extracted fields. Presets are data, so a new report is a
new ``Preset`` value rather than new code. ``timestamp`` and ``thread`` are the
first two blank-separated fields of the line, as text, and ``raw_log`` is the
line with pipes turned into spaces.

``file_latest_milestones`` and ``file_lifecycle`` attach lines to the files a
log started by substring containment. ``contains_pairs`` searches each line
once for all files of its log.
"""

from __future__ import annotations

import re
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import logs as LF
from feedlens.operators.containment import contains_pairs
from feedlens.session import materialize


def _esc(term: str) -> str:
    return re.sub(r"([\\.\[\]{}()*+?^$|])", r"\\\1", term)


def any_term(terms) -> str:
    """Regular expression matching any of the literal terms in a lower-cased line."""
    return "(?:" + "|".join(_esc(t.lower()) for t in terms) + ")"


def any_term_in(low: Column, terms) -> Column:
    """True when the lower-cased line contains any of the terms (substring tests)."""
    cond = None
    for t in terms:
        c = low.contains(t.lower())
        cond = c if cond is None else cond | c
    return cond


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str            # Java regular expression
    lower: bool = True      # match against the lower-cased line
    file: str | None = None  # how to extract file_name when this rule wins


@dataclass(frozen=True)
class Preset:
    prefilter: tuple[str, ...]
    rules: tuple[Rule, ...]
    default: str
    label_column: str = "event_type"
    hint: str | None = None          # name of an extra column filled by ``hint_expr``
    hint_expr: str | None = None     # one of: path, data_file
    with_file: bool = False


_FILE_EXTRACTORS = {
    "start_token": lambda line: LF._nonempty(F.regexp_extract(line, r"processing file name: ([^ ]+)", 1)),
    "bracket": lambda line: LF.first_non_thread_bracket(line),
    "quoted": lambda line: LF.quoted_file_name(line),
    "slash_path": lambda line: F.regexp_substr(line, F.lit(r"/[^ ]+")),
}


def _data_file_hint(line: Column) -> Column:
    # The first match begins where a word begins. Tried from each of its letters, a long word would take very long.
    word = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]+"
    return F.coalesce(*[F.regexp_substr(line, F.lit(word + ext))
                        for ext in (r"\.dat\.gz", r"\.csv", r"\.txt")])


_HINTS = {"path": LF.first_path, "data_file": _data_file_hint}


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Adds what all presets need of a line: ``low``, the text in lower case, ``timestamp`` and ``thread``.

    Stored once, they serve several presets, which then need not work them out again for each test.
    """
    return lines.withColumns({"low": F.lower("line"), "timestamp": LF.nth_field("line", 0), "thread": LF.nth_field("line", 1)})


def classify_lines(lines: DataFrame, preset: Preset) -> DataFrame:
    """Apply a preset: prefilter, first matching rule, extracted fields. ``lines`` may have ``with_line_fields``."""
    lines = lines if "low" in lines.columns else with_line_fields(lines)
    line, low = F.col("line"), F.col("low")
    kept = lines.filter(any_term_in(low, preset.prefilter))
    label = F.lit(preset.default)
    file_name = F.lit(None).cast("string")
    for rule in reversed(preset.rules):
        cond = LF.matches(low if rule.lower else line, rule.pattern)
        label = F.when(cond, F.lit(rule.label)).otherwise(label)
        extracted = (_FILE_EXTRACTORS[rule.file](line) if rule.file
                     else F.lit(None).cast("string"))
        file_name = F.when(cond, extracted).otherwise(file_name)
    cols = [F.col("log_id"), F.col("line_no"), F.col("timestamp"), F.col("thread"), label.alias(preset.label_column)]
    if preset.with_file:
        cols.append(file_name.alias("file_name"))
    if preset.hint:
        cols.append(_HINTS[preset.hint_expr](line).alias(preset.hint))
    cols.append(LF.pipe_safe(line).alias("raw_log"))
    return kept.select(*cols)


_JOB_RULES = (
    Rule("SPARK_JOB_STARTED", r"job.*start|starting.*job|got job"),
    Rule("SPARK_JOB_FINISHED", r"job.*finish|finished.*job"),
    Rule("STAGE_SUBMITTED", r"stage.*submit|submitting.*stage"),
    Rule("STAGE_FINISHED", r"stage.*finish|finished.*stage"),
)

# Report presets: prefilter terms, label rules in priority order, default label.
PRESETS: dict[str, Preset] = {
    "classify_file_events": Preset(
        prefilter=("processing file name", "filter processing completed", "kafka message",
                   "moving file", "archive", "parquet", "write", "save", "DAGScheduler", "Job",
                   "Stage", "SparkContext", "processFile", "SUCCESS", "FAILED"),
        rules=(
            Rule("PROCESSING_START", r"processing file name: [^ ]", lower=False, file="start_token"),
            Rule("FILTER_PROCESSING_COMPLETED", r"filter processing completed", lower=False,
                 file="bracket"),
            Rule("KAFKA_AUDIT", r"kafka message", lower=False, file="quoted"),
            Rule("HDFS_MOVE_ARCHIVE", r"moving file", file="slash_path"),
            Rule("PARQUET_WRITE_OR_SAVE", r"parquet|write|save"),
            Rule("SPARK_JOB_STAGE_EVENT", r"dagscheduler|job|stage|sparkcontext"),
            Rule("SUCCESS", r"success"),
            Rule("FAILED_OR_ERROR", r"fail|error|exception"),
        ),
        default="OTHER", with_file=True),
    "classify_job_events": Preset(
        prefilter=("DAGScheduler", "Job", "Stage", "SparkContext", "SQLExecution", "executor",
                   "task"),
        rules=_JOB_RULES + (Rule("DAGSCHEDULER", r"dagscheduler"),),
        default="SPARK_OTHER", label_column="spark_event_type"),
    "classify_write_events": Preset(
        prefilter=("parquet", "write", "save", "InsertIntoHadoopFsRelation", "FileOutputCommitter",
                   "commit"),
        rules=(Rule("PARQUET", r"parquet"), Rule("WRITE_SAVE", r"write|save"),
               Rule("COMMIT", r"commit")),
        default="WRITE_OTHER"),
    "classify_archive_events": Preset(
        prefilter=("moving file", "move", "rename", "archive", "delete", "_peak_mode_processing"),
        rules=(Rule("RENAME", r"rename"), Rule("MOVE", r"moving file|move"),
               Rule("ARCHIVE", r"archive"), Rule("DELETE", r"delete"),
               Rule("PEAK_MODE_PROCESSING", r"_peak_mode_processing")),
        default="HDFS_OTHER"),
    "classify_completion_events": Preset(
        prefilter=("filter processing completed", "SUCCESS", "FAILED", "completed", "done",
                   "kafka message", "Exception", "ERROR"),
        rules=(
            Rule("FILTER_COMPLETED", r"filter processing completed", file="bracket"),
            Rule("KAFKA_SUCCESS", r"^(?=.*kafka message)(?=.*success)", file="quoted"),
            Rule("SUCCESS", r"success"),
            Rule("FAILED_OR_ERROR", r"failed|exception|error"),
            Rule("COMPLETED", r"done|completed"),
        ),
        default="OTHER_COMPLETION", with_file=True),
    "classify_processing_events": Preset(
        prefilter=("processing file name", "processFile", "processing file", "completed file",
                   "file processing completed", "SUCCESS", "FAILED", "Exception", "ERROR"),
        rules=(
            Rule("PROCESSING_START", r"processing file name: [^ ]", lower=False, file="start_token"),
            Rule("PROCESSFILE_EVENT", r"processfile"),
            Rule("FILTER_PROCESSING_COMPLETED", r"filter processing completed", file="bracket"),
            Rule("SUCCESS_EVENT", r"success", file="quoted"),
            Rule("FAILED_OR_ERROR", r"failed|exception|error", file="quoted"),
        ),
        default="OTHER_FILE_EVENT", with_file=True),
    "classify_transform_events": Preset(
        prefilter=("transformation", "transform", "dmw", "filter", "filtercriteria",
                   "filter criteria", "aggregation", "aggregate", "generatedfeed", "xml", "mapping",
                   "rule", "expression", "Initializing DataFrame", "filter processing completed"),
        rules=(Rule("FILTER_COMPLETED", r"filter processing completed"),
               Rule("DATAFRAME_INIT", r"initializing dataframe"), Rule("DMW", r"dmw"),
               Rule("TRANSFORMATION", r"transform"),
               Rule("FILTER_CRITERIA", r"filtercriteria|filter criteria"),
               Rule("AGGREGATION", r"aggregat"), Rule("GENERATED_FEED_XML", r"generatedfeed|xml")),
        default="OTHER_TRANSFORMATION_FILTER"),
    "classify_write_paths": Preset(
        prefilter=("parquet", "pqt", "write", "save", "output path", "target path",
                   "InsertIntoHadoopFsRelation", "FileOutputCommitter", "commit", "committed",
                   "_temporary", "part-"),
        rules=(Rule("PARQUET", r"parquet"), Rule("PQT", r"pqt"), Rule("WRITE_SAVE", r"write|save"),
               Rule("COMMIT", r"commit")),
        default="OTHER_WRITE", hint="path_or_file_hint", hint_expr="path"),
    "classify_runtime_events": Preset(
        prefilter=("DAGScheduler", "Job", "Stage", "Submitting", "finished", "ResultStage",
                   "ShuffleMapStage", "SparkContext", "SQLExecution", "FileScan", "broadcast",
                   "executor", "task", "shuffle", "spill", "GC"),
        rules=_JOB_RULES + (
            Rule("SHUFFLE", r"shuffle"), Rule("SPILL", r"spill"), Rule("GC", r"gc|garbage"),
            Rule("EXECUTOR", r"executor"), Rule("TASK", r"task"),
            Rule("DAGSCHEDULER", r"dagscheduler")),
        default="SPARK_OTHER", label_column="spark_event_type"),
    "classify_move_paths": Preset(
        prefilter=("moving file", "move", "rename", "archive", "delete", "copy",
                   "_peak_mode_processing", "source to archive", "done"),
        rules=(Rule("RENAME", r"rename"), Rule("MOVE", r"moving file|move"),
               Rule("ARCHIVE", r"archive"), Rule("COPY", r"copy"), Rule("DELETE", r"delete"),
               Rule("PEAK_MODE_PROCESSING", r"_peak_mode_processing")),
        default="HDFS_OTHER", hint="source_or_target_hint", hint_expr="path"),
    "classify_size_events": Preset(
        prefilter=("file size", "filesize", "size=", "bytes", "length", "content length", "len=",
                   "record_count", "record count", "records", "number of records", "input size",
                   "output size"),
        rules=(Rule("FILE_SIZE_OR_BYTES", r"file size|filesize|bytes|length|len="),
               Rule("RECORD_COUNT", r"record_count|record count|records"),
               Rule("INPUT_SIZE", r"input size"), Rule("OUTPUT_SIZE", r"output size")),
        default="SIZE_RECORD_OTHER", hint="file_or_metric_hint", hint_expr="data_file"),
    "classify_categories": Preset(
        prefilter=("processing file name", "processFile", "recon_id", "reconid", "recon name",
                   "file size", "filesize", "bytes", "record_count", "record count", "records",
                   "transform", "dmw", "filter", "aggregation", "generatedfeed", "xml", "parquet",
                   "pqt", "write", "save", "output path", "target path",
                   "InsertIntoHadoopFsRelation", "FileOutputCommitter", "commit", "archive",
                   "moving file", "kafka message", "audit", "shuffle", "spill", "GC", "executor",
                   "DAGScheduler", "Job", "Stage", "Exception", "ERROR", "FAILED", "SUCCESS"),
        rules=(
            Rule("FILE_PROCESSING", r"processing file name|processfile"),
            Rule("TRANSFORMATION_FILTER", r"transform|dmw|filter|aggregation|generatedfeed|xml"),
            Rule("PARQUET_WRITE", r"parquet|pqt|write|save|commit"),
            Rule("SPARK_EVENT", r"dagscheduler|job|stage|sparkcontext|executor|task|shuffle|spill|gc"),
            Rule("HDFS_ARCHIVE_MOVE", r"archive|move|rename|delete|copy"),
            Rule("KAFKA_AUDIT", r"kafka|audit|insert"),
            Rule("SIZE_RECORD", r"file size|filesize|bytes|record_count|record count|records"),
            Rule("ERROR_FAILURE", r"exception|error|failed"),
        ),
        default="OTHER_RELEVANT", label_column="category"),
}


def classify(lines: DataFrame, name: str) -> DataFrame:
    return classify_lines(lines, PRESETS[name])


# ------------------------------------------------------ audit line report

AUDIT_PREFILTER = ("kafka message", "audit", "INSERT", "status", "SUCCESS", "FAILED",
                   "record_count", "record count", "file_name", "recon_id", "reconid")


def classify_audit_events(lines: DataFrame) -> DataFrame:
    """Audit and broker message lines: kind, recon id, file, status and a record-count hint.

    Kinds: KAFKA_MESSAGE, AUDIT, AUDIT_INSERT, else OTHER_AUDIT. Status:
    SUCCESS if the line says success (it wins over failure), FAILED_OR_ERROR
    for failed, failure or error, else NULL. The unquoted recon id and record
    count forms keep their key (``recon_id=7``); ``recon_id_num`` and
    ``record_count_num`` hold the numbers (the latter also from a JSON number).
    """
    lines = lines if "low" in lines.columns else with_line_fields(lines)
    line, low = F.col("line"), F.col("low")
    kept = lines.filter(any_term_in(low, AUDIT_PREFILTER))
    kind = (F.when(low.contains("kafka message"), "KAFKA_MESSAGE").when(low.contains("audit"), "AUDIT")
            .when(low.contains("insert"), "AUDIT_INSERT").otherwise("OTHER_AUDIT"))
    recon = F.coalesce(LF._nonempty(F.regexp_extract(line, r'"recon_id":"([^"]+)"', 1)),
                       F.regexp_substr(line, F.lit(r"recon_id[=: ]+[0-9]+")))
    status = (F.when(low.contains("success"), "SUCCESS")
              .when(LF.matches(low, "failed|failure|error"), "FAILED_OR_ERROR"))
    record = F.coalesce(F.regexp_substr(line, F.lit(r"record_count[=: ]+[0-9]+")),
                        LF._nonempty(F.regexp_extract(line, r'"record_count":"([^"]+)"', 1)))
    return kept.select(
        "log_id", "line_no", "timestamp", "thread", kind.alias("event_type"), recon.alias("recon_id"),
        LF._nonempty(F.regexp_extract(line, r'"file_name":"([^"]+)"', 1)).alias("file_name"),
        status.alias("status"), record.alias("record_count_hint"),
        F.regexp_extract(recon, r"([0-9]+)$", 1).try_cast("bigint").alias("recon_id_num"),
        F.coalesce(F.regexp_extract(record, r"([0-9]+)$", 1).try_cast("bigint"),
                   F.regexp_extract(line, r'"record_count":"?([0-9]+)', 1).try_cast("bigint"))
        .alias("record_count_num"),
        LF.pipe_safe(line).alias("raw_log"))


# -------------------------------------------------- milestones of started files


def _started_files(lines: DataFrame, clean: bool) -> DataFrame:
    start = LF._nonempty(F.regexp_extract("line", r"processing file name: ([^ ]+)", 1))
    rows = lines.select("log_id", "line_no", LF.nth_field("line", 0).alias("ts"),
                        LF.nth_field("line", 1).alias("thread"), start.alias("file_name"))
    if clean:
        rows = rows.withColumn("file_name", LF._nonempty(
            F.regexp_replace("file_name", r"[\"\[\],\r]", "")))
    return rows.filter(F.col("file_name").isNotNull())


def _line_order(c_ts: str = "ts") -> Column:
    return F.struct(F.col("line_no").alias("l"))


def file_latest_milestones(lines: DataFrame) -> DataFrame:
    """Per started file of each log: the last start, its thread, and the last filter,
    write, archive and audit-success times (timestamps as written, line order).

    Filter and audit lines attach by the exact name they carry; write and
    archive lines attach to every started file whose name they contain, from
    the file's first start on.
    """
    starts = _started_files(lines, clean=False)
    first_start = starts.groupBy("log_id", "file_name").agg(
        F.min("line_no").alias("first_start_line"),
        F.max_by(F.struct("ts", "thread"), "line_no").alias("last"))
    base = lines.select("log_id", "line_no", "line", LF.nth_field("line", 0).alias("ts"))
    low = F.lower(F.col("line"))
    filt = (base.filter(low.contains("filter processing completed"))
            .withColumn("file_name", LF.first_non_thread_bracket("line"))
            .groupBy("log_id", "file_name").agg(F.max_by("ts", "line_no").alias("filter_completed_time")))
    kafka = (base.filter(low.contains("kafka message") & low.contains("success"))
             .withColumn("file_name", LF.quoted_file_name("line"))
             .groupBy("log_id", "file_name").agg(F.max_by("ts", "line_no").alias("kafka_success_time")))
    wrote, moved = LF.matches(low, "parquet|write|save"), low.contains("moving file")
    kw = materialize(base.filter(wrote | moved).withColumns({"wrote": wrote, "moved": moved}), "file-lines")
    pairs = contains_pairs(kw, first_start.select("log_id", "file_name", "first_start_line"), "log_id",
                           ["line_no", "ts", "wrote", "moved"], "line", "file_name")
    contained = pairs.filter("line_no >= first_start_line").groupBy("log_id", "file_name").agg(
        F.max_by(F.when(F.col("wrote"), F.col("ts")), F.when(F.col("wrote"), F.col("line_no"))).alias("parquet_write_time"),
        F.max_by(F.when(F.col("moved"), F.col("ts")), F.when(F.col("moved"), F.col("line_no"))).alias("archive_time"))
    out = (first_start.join(filt, ["log_id", "file_name"], "left")
           .join(kafka, ["log_id", "file_name"], "left")
           .join(contained, ["log_id", "file_name"], "left"))
    return out.select("log_id", "file_name", F.col("last.ts").alias("start_time"),
                      F.col("last.thread").alias("start_thread"), "filter_completed_time",
                      "parquet_write_time", "archive_time", "kafka_success_time")


# Keyword groups of the lifecycle report, matched on the lower-cased line.
LIFECYCLE_GROUPS = (
    ("transformation", r"dmw|transformation|transform|filtercriteria|filter criteria|aggregation|generatedfeed|xml|rule"),
    ("parquet", r"parquet|pqt|write|save|insertintohadoopfsrelation|fileoutputcommitter|commit|part-"),
    ("spark", r"dagscheduler|job|stage|sparkcontext|sqlexecution|executor|task"),
    ("archive", r"moving file|move|rename|archive|delete|_peak_mode_processing"),
    ("record", r"record_count|record count|records"),
    ("size", r"file size|filesize|bytes|length|content length|len="),
)


def file_lifecycle(lines: DataFrame) -> DataFrame:
    """Per started file of each log, twenty-five lifecycle columns (times as written).

    First start and its thread; first filter completion (exact bracketed
    name); first, last and count of transformation, write, job and archive
    lines containing the name from the first start on; first and last audit
    message and the last success and failure (exact quoted name); count and
    last text of record-count and size lines. Names are cleaned of quotes,
    commas, brackets and carriage returns.

    The log table is read once: every line any branch needs is projected to
    its flags and extracted names in one pass and checkpointed, so the
    regular expressions run once per line and each branch reads the narrow
    copy instead of the raw text.
    """
    line = F.col("line")
    low = F.lower(line)

    def clean(c):
        return LF._nonempty(F.regexp_replace(c, r"[\"\[\],\r]", ""))

    is_start = line.contains("processing file name: ")
    is_filt = low.contains("filter processing completed")
    is_audit = LF.matches(low, "kafka message|audit|insert")
    groups = {name: LF.matches(low, p) for name, p in LIFECYCLE_GROUPS}
    is_kw = reduce(lambda a, b: a | b, groups.values())
    cand = lines.filter(is_start | is_filt | is_audit | is_kw).select(
        "log_id", "line_no", LF.nth_field(line, 0).alias("ts"),
        F.when(is_start, LF.nth_field(line, 1)).alias("thread"),
        F.when(is_start, clean(F.regexp_extract(line, r"processing file name: ([^ ]+)", 1)))
        .alias("start_file"),
        F.when(is_filt, clean(LF.first_non_thread_bracket(line))).alias("filt_file"),
        F.when(is_audit, clean(F.regexp_extract(line, r'"file_name":"([^"]+)"', 1)))
        .alias("audit_file"),
        low.contains("success").alias("ok"), LF.matches(low, "failed|failure|error").alias("bad"),
        is_kw.alias("kw"),
        *[hit.alias(f"g_{name}") for name, hit in groups.items()],
        F.when(is_kw, line).alias("line"))
    cand = materialize(cand)

    starts = cand.filter(F.col("start_file").isNotNull())
    first = starts.groupBy("log_id", F.col("start_file").alias("file_name")).agg(
        F.min_by(F.struct("ts", "thread", "line_no"), "line_no").alias("s"))
    first = first.select("log_id", "file_name", F.col("s.ts").alias("processing_start"),
                         F.col("s.thread").alias("start_thread"),
                         F.col("s.line_no").alias("first_start_line"))
    filt = (cand.filter(F.col("filt_file").isNotNull())
            .groupBy("log_id", F.col("filt_file").alias("file_name"))
            .agg(F.min_by("ts", "line_no").alias("filter_completed")))
    ok, bad = F.col("ok"), F.col("bad")
    kafka = (cand.filter(F.col("audit_file").isNotNull())
             .groupBy("log_id", F.col("audit_file").alias("file_name")).agg(
                 F.min_by("ts", "line_no").alias("kafka_first"),
                 F.max_by("ts", "line_no").alias("kafka_last"),
                 F.max_by(F.when(ok, F.col("ts")), F.when(ok, F.col("line_no"))).alias("kafka_success"),
                 F.max_by(F.when(bad, F.col("ts")), F.when(bad, F.col("line_no"))).alias("kafka_failed"),
                 F.count(F.lit(1)).alias("kafka_event_count")))

    flags = [f"g_{name}" for name, _ in LIFECYCLE_GROUPS]
    # Only lines about records and sizes are shown in the report, so only their text goes along with the pair.
    kw = cand.filter("kw").withColumn("shown", F.when(F.col("g_record") | F.col("g_size"), LF.pipe_safe("line")))
    pairs = contains_pairs(kw, first.select("log_id", "file_name", "first_start_line"), "log_id",
                           ["line_no", "ts", "shown", *flags], "line", "file_name").filter("line_no >= first_start_line")
    aggs = []
    for name, _ in LIFECYCLE_GROUPS:
        hit = F.col(f"g_{name}")
        if name in ("record", "size"):
            aggs += [F.count_if(hit).alias(f"{name}_event_count"),
                     F.max_by(F.when(hit, F.col("shown")), F.when(hit, F.col("line_no")))
                     .alias(f"{name}_last_line")]
        else:
            aggs += [F.min_by(F.when(hit, F.col("ts")), F.when(hit, F.col("line_no"))).alias(f"{name}_first"),
                     F.max_by(F.when(hit, F.col("ts")), F.when(hit, F.col("line_no"))).alias(f"{name}_last"),
                     F.count_if(hit).alias(f"{name}_event_count")]
    contained = pairs.groupBy("log_id", "file_name").agg(*aggs)
    out = (first.join(filt, ["log_id", "file_name"], "left")
           .join(kafka, ["log_id", "file_name"], "left")
           .join(contained, ["log_id", "file_name"], "left"))
    zero = F.lit(0).cast("bigint")
    counts = ["transformation_event_count", "parquet_event_count", "spark_event_count",
              "archive_event_count", "kafka_event_count", "record_event_count", "size_event_count"]
    return out.select(
        "log_id", "file_name", "start_thread", "processing_start", "filter_completed",
        "transformation_first", "transformation_last", "parquet_first", "parquet_last",
        "spark_first", "spark_last", "archive_first", "archive_last", "kafka_first", "kafka_last",
        "kafka_success", "kafka_failed",
        *[F.coalesce(c, zero).alias(c) for c in counts],
        F.col("record_last_line"), F.col("size_last_line"))

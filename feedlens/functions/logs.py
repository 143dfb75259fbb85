"""Per-line fields of loader application logs, as Spark column expressions.

A log line looks like ``[yyyy-]MM-ddTHH:mm:ss[.f] [thread] LEVEL Logger - text``.
Everything here is a built-in expression (regular expressions run in the JVM
inside whole-stage code generation); no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.common import APPLICATION_ID_PATTERN

# First timestamp in a line: optional year, month-day, 'T', time, optional fraction.
TIMESTAMP_PATTERN = r"(?:\d{4}-)?\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"

# Worker thread written as [T-<n>].
THREAD_PATTERN = r"\[(T-\d+)\]"

# How a line names a data file: a phrase, and what stands after it.
TOKEN = r"[^\s,;]+"
DATA_FILE_ENDINGS = ("dat", "txt", "csv", "psv", "gz", "zip", "parquet", "orc", "json")
AFTER = {
    "token, perhaps after a colon": rf"\s*:?\s*({TOKEN})",
    "token": rf"\s+({TOKEN})",
    "data file further on": rf".*?({TOKEN}\.(?:{'|'.join(DATA_FILE_ENDINGS)})(?:\.gz)?)",
    "quoted value": r"""['"]?\s*[:=]\s*['"]([^'"]+)['"]""",
    "path to path": r"\s+(\S+)\s+to\s+(\S+)",
    "path to path, done": r"\s+(\S+)\s+to\s+(\S+).*done",
}
# The first phrase that is found with what should follow it names the file.
FILE_PHRASES = (
    ("processing file name", "token, perhaps after a colon"),
    ("initializing dataframe for", "token"),
    ("filter processing completed", "data file further on"),
    ("file_name", "quoted value"),
    ("moving file from", "path to path"),
    ("moving file", "path to path, done"),
)

# The nine event labels and their case-insensitive triggers, in rule order.
EVENT_LABELS = (
    ("FILE_PROCESSING_START", r"processing file name"),
    ("DATAFRAME_INIT", r"Initializing DataFrame"),
    ("FILTER_DMW_COMPLETED", r"filter processing completed|processDMW.*completed"),
    ("PARQUET_WRITE", r"parquet|savePrq|InsertIntoHadoopFsRelation|FileOutputCommitter"),
    ("SPARK_JOB_EVENT", r"DAGScheduler|Job [0-9]+|Job started|Job finished|Submitting job|"
                        r"ResultStage|ShuffleMapStage|SparkContext|SQLExecution|Stage [0-9]+"),
    ("HDFS_RENAME_MOVE_ARCHIVE", r"rename|moving file|moveFile|archive|_peak_mode_processing|delete"),
    ("KAFKA_AUDIT_SUCCESS", r"""kafka message.*SUCCESS|status['"]?\s*[:=]\s*['"]SUCCESS"""),
    ("FAILURE_ERROR", r"ERROR|Exception|FAILED"),
    ("COMPLETION", r"completed|success|done"),
)

# Labels whose events can complete a file.
COMPLETION_LABELS = ("FILTER_DMW_COMPLETED", "KAFKA_AUDIT_SUCCESS", "HDFS_RENAME_MOVE_ARCHIVE",
                     "COMPLETION")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonempty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def timestamp_text(line: str | Column = "line") -> Column:
    """The first timestamp as written, NULL when the line has none."""
    return F.regexp_substr(_c(line), F.lit(TIMESTAMP_PATTERN))


def parse_log_timestamp(raw: str | Column, default_year: int | None) -> Column:
    """Parse the timestamp text; a missing year takes ``default_year`` (NULL if None).

    Impossible dates and times give NULL.
    """
    raw = _c(raw)
    has_year = raw.rlike(r"^\d{4}-")
    if default_year is None:
        full = F.when(has_year, raw)
    else:
        full = F.when(has_year, raw).otherwise(F.concat(F.lit(f"{default_year:04d}-"), raw))
    return full.try_cast("timestamp_ntz")


def thread(line: str | Column = "line") -> Column:
    """Worker thread such as 'T-7' from the first '[T-<n>]', else NULL."""
    return _nonempty(F.regexp_extract(_c(line), THREAD_PATTERN, 1))


def run_id(line: str | Column = "line") -> Column:
    """First application id in the line, else NULL."""
    return F.regexp_substr(_c(line), F.lit(APPLICATION_ID_PATTERN))


def base_name(path: Column) -> Column:
    """Part after the last '/' or backslash."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


_META = set(".^$*+?()[]{}\\|")


def literal_alternatives(pattern: str) -> list[str] | None:
    """The alternatives of ``a|b|c`` when every one is plain text, else None."""
    parts = pattern.split("|")
    if any(not p or any(ch in _META for ch in p) for p in parts):
        return None
    return parts


def matches(text: Column, pattern: str) -> Column:
    """``text rlike pattern``, with plain-text alternatives tested by ``contains``.

    Alternatives without regular-expression syntax become substring tests,
    which run much faster; the rest stay one regular expression.
    """
    if any(ch in pattern for ch in "()[]{}\\"):
        return text.rlike(pattern)  # groups, classes or escapes: keep it one expression
    parts = pattern.split("|")
    plain = [p for p in parts if p and not any(ch in _META for ch in p)]
    other = [p for p in parts if p not in plain]
    cond = None
    for p in plain:
        c = text.contains(p)
        cond = c if cond is None else cond | c
    if other:
        c = text.rlike("|".join(other))
        cond = c if cond is None else cond | c
    return cond


def _lower_pattern(pattern: str) -> str:
    """The pattern for matching a lower-cased line (its escapes are all lower-case)."""
    assert not any(e in pattern for e in ("\\S", "\\D", "\\W", "\\B"))
    return pattern.lower()


def file_refs(line: str | Column = "line", low: Column | None = None) -> Column:
    """Struct (file_name, source_path, target_path): the data file that the line names, and both paths of a move.

    ``low`` is the lower-cased line, when the caller has it already. A test for the phrase comes first, so that
    patterns run on few lines.
    """
    line = _c(line)
    low = F.lower(line) if low is None else low
    found = []
    for phrase, after in FILE_PHRASES:
        pattern = f"(?i){phrase}{AFTER[after]}"
        first, none = F.regexp_extract(line, pattern, 1), F.lit(None).cast("string")
        is_move = after.startswith("path")
        named = F.struct(
            _nonempty(base_name(F.regexp_replace(first, r"^\[", "") if after == "data file further on" else first)).alias("file_name"),
            (first if is_move else none).alias("source_path"),
            (F.regexp_extract(line, pattern, 2) if is_move else none).alias("target_path"))
        found.append(F.when(low.contains(phrase) & line.rlike(pattern), named))
    return F.coalesce(*found, F.struct(*[F.lit(None).cast("string").alias(c)
                                         for c in ("file_name", "source_path", "target_path")]))


def event_labels(line: str | Column = "line", rules=EVENT_LABELS, low: Column | None = None) -> Column:
    """Every matching label, in rule order; an empty array when none match.

    Rules are case-insensitive: they run on the lower-cased line.
    """
    low = F.lower(_c(line)) if low is None else low
    return F.array_compact(F.array(*[
        F.when(matches(low, _lower_pattern(pattern)), F.lit(label)) for label, pattern in rules]))


def line_fields(lines, default_year: int | None = 2026):
    """Adds ts_raw, ts, thread, run_id, file_name, source_path, target_path, labels."""
    raw = timestamp_text("line")
    low = F.col("_low")
    return (lines
            .withColumn("_low", F.lower("line"))
            .withColumn("ts_raw", raw)
            .withColumn("ts", parse_log_timestamp(F.col("ts_raw"), default_year))
            .withColumn("thread", thread("line"))
            .withColumn("run_id", run_id("line"))
            .withColumn("_refs", file_refs("line", low))
            .withColumn("file_name", F.col("_refs.file_name"))
            .withColumn("source_path", F.col("_refs.source_path"))
            .withColumn("target_path", F.col("_refs.target_path"))
            .withColumn("labels", event_labels("line", low=low))
            .drop("_refs", "_low"))


# ----------------------------------------------------- keyword report fields

def blank_fields(line: str | Column = "line", limit: int = -1) -> Column:
    """The line split on runs of spaces and tabs, leading blanks ignored; with a limit, the last field is the rest."""
    return F.split(F.regexp_replace(_c(line), r"^[ \t]+", ""), r"[ \t]+", limit)


def nth_field(line: str | Column, n: int) -> Column:
    """The n-th (0-based) blank-separated field, NULL when missing or empty."""
    return _nonempty(F.get(blank_fields(line, n + 2), n))


def pipe_safe(line: str | Column = "line") -> Column:
    """The text with each '|' replaced by a space."""
    return F.replace(_c(line), F.lit("|"), F.lit(" "))


def first_non_thread_bracket(line: str | Column = "line") -> Column:
    """Content of the first [...] in the line that is not a thread like [T-3]."""
    inner = F.regexp_extract_all(_c(line), F.lit(r"\[([^\]]+)\]"), F.lit(1))
    return F.get(F.filter(inner, lambda x: ~x.rlike(r"^T-[0-9]+$")), 0)


def quoted_file_name(line: str | Column = "line") -> Column:
    """Value of "file_name":"..." written exactly so, else NULL."""
    return _nonempty(F.regexp_extract(_c(line), r'"file_name":"([^"]+)"', 1))


def first_path(line: str | Column = "line") -> Column:
    """First 'hdfs://' plus the following non-space run, else the first '/' and its run."""
    line = _c(line)
    return F.coalesce(F.regexp_substr(line, F.lit(r"hdfs://[^ ]+")),
                      F.regexp_substr(line, F.lit(r"/[^ ]+")))

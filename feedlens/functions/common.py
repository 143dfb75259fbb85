"""Expressions used across the audit, log and ingestion operators.

Durations are computed in whole seconds and rounded half away from zero with
integer arithmetic, so results do not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components whose audit rows are file loads ("PP" rows).
PP_COMPONENTS = ("DataPreProcessor", "CorePreProcessor")

# Components reported by the component timeline, in the order they are listed.
TIMELINE_COMPONENTS = (
    "DataConnector", "DataMerger", "DataPreProcessor", "CorePreProcessor",
    "ReconSchedule", "ReconScheduler", "ReconLauncher", "ReconEngine",
)

# Statuses that count as a successful merge.
MERGE_SUCCESS_STATUSES = ("SUCCESS", "FINISHED", "COMPLETED")

# A Spark application id as it appears in messages and log lines.
APPLICATION_ID_PATTERN = r"application_[0-9]+_[0-9]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pp(comp: str | Column = "comp_nm") -> Column:
    """True for file-load components, compared exactly (case and spaces matter)."""
    return col(comp).isin(*PP_COMPONENTS)


def application_id(text: str | Column) -> Column:
    """First application id in the text, NULL when there is none."""
    return F.regexp_substr(col(text), F.lit(APPLICATION_ID_PATTERN))


def may_name_application(text: str | Column) -> Column:
    """A substring test every text with an application id passes.

    Placed before a filter on ``application_id``, it lets most rows skip the
    regular expression; a filter on the extracted id is pushed below the
    projection that extracts it, so without the guard every row runs it.
    """
    return col(text).contains("application_")


def cob_key(cob: str | Column = "cob_date") -> Column:
    """Business-date key: trimmed, dashes removed, so 2026-03-22 equals 20260322."""
    return F.replace(F.trim(col(cob)), F.lit("-"), F.lit(""))


def decimal_text(c: str | Column) -> Column:
    """An integer id as decimal text."""
    return col(c).cast("string")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, each truncated to the second first."""
    s = F.date_trunc("second", col(start)).cast("timestamp_ntz")
    e = F.date_trunc("second", col(end)).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", s, e)


def _round_ratio(seconds: Column, divisor: int) -> Column:
    """seconds / divisor to 2 places, half away from zero, as a double."""
    scaled = F.abs(seconds) * 100
    rounded = F.floor((scaled * 2 + divisor) / (2 * divisor))
    return (F.signum(seconds) * rounded / 100.0).cast("double")


def span_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from start to end, both cut to whole seconds, 2 places half-up."""
    return _round_ratio(seconds_between(start, end), 60)


def span_hours(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end, both cut to whole seconds, 2 places half-up."""
    return _round_ratio(seconds_between(start, end), 3600)


def sum_or_zero(c: str | Column) -> Column:
    """Sum with NULL values counted as 0."""
    return F.sum(F.coalesce(col(c), F.lit(0))).cast("bigint")


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the week holding ts, as timestamp_ntz."""
    return F.date_trunc("week", col(ts)).cast("timestamp_ntz")


def nullif_blank(c: str | Column) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)

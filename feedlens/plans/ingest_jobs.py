"""Jobs over the landing-zone listing, delivered entity rows and reconciliation feeds.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; defaults are
the standard run parameters (landing root, caps, as-of times, target tables).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import changes as C
from feedlens.operators import key_search as K
from feedlens.operators import quality as Q
from feedlens.operators import reconcile as RC
from feedlens.operators import selection as S
from feedlens.operators import transforms as X
from feedlens.session import materialize, new_work_dir
from feedlens.sinks import reports as sinks
from feedlens.sinks.keyed_table import KeyedTable
from feedlens.sources import routing as RT
from feedlens.sources.readers import hadoop_path
from feedlens.sources.tables import Tables

LANDING_ROOT = "s3a://lz-demo-bucket/landing/"
TARGET_TABLES = ("edm_entity", "edm_entity_addr", "edm_entity_rel", "cash_position", "trade_event")
PICKUP_CAP = 30
FIRST_N_CAP = 60
OWN_RUN = "application_1767225600000_0000002"
CLAIM_AS_OF = dt.datetime(2026, 3, 29)
ARCHIVE_START = dt.date(2026, 3, 29)
ENTITY_KEY_CANDIDATES = (("entity_id",), ("entity_id", "event_time"), ("entity_id", "entity_code"))


def _landing(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).landing_files


def _entities(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).entity_rows


def _trades(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).trade_feed


# ------------------------------------------------------------- listing

def file_manifest(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT) -> DataFrame:
    return RT.file_manifest(_landing(spark, tables_dir), root).select(
        "seq", "path", "file_name", "size", "modified_at")


def route_by_pattern(spark, tables_dir, tables=TARGET_TABLES):
    return RT.route_by_pattern(_landing(spark, tables_dir), tables)


def route_by_prefix(spark, tables_dir, tables=TARGET_TABLES):
    return RT.route_by_prefix(_landing(spark, tables_dir), tables)


def route_by_stem(spark, tables_dir, tables=TARGET_TABLES):
    meta = {t: {"location": f"tables/{t}", "schema_path": f"schemas/{t}"} for t in tables}
    return RT.route_by_stem(_landing(spark, tables_dir), meta)


def detect_format(spark, tables_dir):
    return RT.detect_format(_landing(spark, tables_dir))


def with_business_date(spark, tables_dir):
    return S.with_business_date(_landing(spark, tables_dir))


def select_first_n(spark, tables_dir, cap: int = FIRST_N_CAP):
    return S.select_first_n(S.pending_files(_landing(spark, tables_dir)), cap)


def stale_claims(spark, tables_dir, as_of=CLAIM_AS_OF, minutes: int = 60):
    return S.stale_claims(_landing(spark, tables_dir), as_of, minutes)


def _pickup(spark, tables_dir, cap, claims_path: str | None = None, run_id: str = OWN_RUN, now=CLAIM_AS_OF):
    """Pending files without those that other runs claimed at ``claims_path``, and the run's selection of them."""
    pending = S.pending_files(_landing(spark, tables_dir))
    if claims_path:
        path, fs = hadoop_path(spark, claims_path)
        if fs.exists(path):
            pending = S.exclude_claimed(pending, spark.read.parquet(claims_path), run_id, now)
    return pending, S.select_whole_groups(pending, cap)


def file_pickup_selection(spark: SparkSession, tables_dir: str, cap: int = PICKUP_CAP, run_id: str = OWN_RUN,
                          now: dt.datetime = CLAIM_AS_OF, claims_path: str | None = None,
                          summary_path: str | None = None) -> DataFrame:
    """Select this run's files, append its claims to ``claims_path`` and write its summary.

    Files on which other runs hold a fresh claim there are left out, so runs that share the folder never take the
    same file. The selection is computed once: claims, summary and result read one copy.
    """
    pending, selected = _pickup(spark, tables_dir, cap, claims_path, run_id, now)
    selected = materialize(selected, "pickup")
    work = new_work_dir(spark, "pickup-run")
    S.claim_files(selected, run_id, now).write.mode("append").parquet(claims_path or f"{work}/claims")
    S.pickup_summary(pending, selected, cap).write.mode("overwrite").parquet(summary_path or f"{work}/summary")
    return selected.drop("_group_size")


def pickup_summary(spark, tables_dir, cap: int = PICKUP_CAP):
    pending, selected = _pickup(spark, tables_dir, cap)
    return S.pickup_summary(pending, selected, cap)


def select_whole_groups(spark, tables_dir, cap: int = PICKUP_CAP):
    """Every pending file with the decision of the next run about it."""
    return S.group_decisions(S.pending_files(_landing(spark, tables_dir)), cap)


def exclude_claimed(spark, tables_dir, run_id: str = OWN_RUN, as_of=dt.datetime(2026, 3, 1), minutes: int = 60):
    """Files in the pending area that no other run holds a fresh claim on."""
    listing = _landing(spark, tables_dir)
    held = S.exclude_claimed(listing.filter(F.col("path").contains("/pending/")),
                             listing.filter("claimed_by is not null"), run_id, as_of, minutes)
    return held.select("seq", "path", "file_name", "recon_id", "claimed_by", "claimed_at")


def drain_pending_rounds(spark, tables_dir, cap: int = PICKUP_CAP):
    return S.drain_pending_rounds(S.pending_files(_landing(spark, tables_dir)), cap)


# ------------------------------------------------------------ entities

def find_unique_keys(spark, tables_dir, candidates=ENTITY_KEY_CANDIDATES):
    return Q.find_unique_keys(_entities(spark, tables_dir), candidates)


def entity_history(spark, tables_dir):
    return C.entity_history(_entities(spark, tables_dir))


def dedupe_by_key(spark, tables_dir):
    return Q.dedupe_by_key(_entities(spark, tables_dir))


def split_valid_rows(spark, tables_dir):
    return Q.split_valid_rows(_entities(spark, tables_dir), ["entity_id"])


def validate_keys(spark, tables_dir):
    return Q.validate_keys(_entities(spark, tables_dir), ["entity_id"])


def conform_types(spark, tables_dir):
    return Q.conform_types(_entities(spark, tables_dir),
                           {"as_of_date": "date", "event_time": "timestamp_ntz"},
                           keep=["batch_no", "entity_id"])


def merge_or_overwrite_load(spark: SparkSession, tables_dir: str,
                            candidates=(("entity_id",), ("entity_id", "event_time"))) -> DataFrame:
    """Apply each arrival batch in turn: merge on its first usable key, else replace."""
    root = new_work_dir(spark, "entity-table")
    return C.apply_successive_loads(spark, _entities(spark, tables_dir), "batch_no", root, candidates)


def last_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest arrival batch changed in the stored entity table, row by row.

    The table holds the latest row of each entity. The batch is merged into it as a new version, and the two versions
    are compared; entities that were delivered again as they were do not appear.
    """
    rows = _entities(spark, tables_dir).filter("entity_id is not null")
    newest = rows.agg(F.max("batch_no")).first()[0]
    is_last = F.col("batch_no").eqNullSafe(F.lit(newest))
    kept = ["entity_id", "entity_name", "entity_code", "as_of_date", "event_time"]
    table = KeyedTable(spark, new_work_dir(spark, "entity-versions"), ["entity_id"])
    table.overwrite(Q.dedupe_by_key(rows.filter(~is_last)).select(*kept), 1)
    table.merge(Q.dedupe_by_key(rows.filter(is_last)).select(*kept), 2)
    return C.version_changes(table, 1, 2, ["entity_id"])


# --------------------------------------------------------------- trades

def parse_numbers(spark, tables_dir):
    return X.parse_numbers(_trades(spark, tables_dir), "amount_text")


def parse_float_int(spark, tables_dir):
    return X.parse_float_int(_trades(spark, tables_dir), "amount_text")


def strip_characters(spark, tables_dir):
    t = _trades(spark, tables_dir)
    return t.select("row_id", X.strip_characters("narrative").alias("narrative_clean"))


def derive_columns(spark, tables_dir):
    """Feed records with the text values that their feeds' TRANSFORM rules derive (steps such as
    ``trim(upper(col7))`` over the record's positional columns)."""
    t = Tables(spark, tables_dir)
    return X.derive_record_columns(t.feed_records, t.feed_config, t.feed_rules)


def discover_merge_keys(spark, tables_dir):
    """The smallest sets of columns that identify every record of each feed, to merge or match on."""
    return K.discover_keys(Tables(spark, tables_dir).feed_records, ["recon_id", "side"])


def transform_rule_steps(spark, tables_dir):
    """Every step of every TRANSFORM rule, parsed into its nested functions and column
    position; ``functions`` is NULL for a step that cannot be evaluated."""
    return X.rule_steps(Tables(spark, tables_dir).feed_rules)


def match_funnel(spark, tables_dir):
    return RC.match_funnel(_trades(spark, tables_dir))


def sample_keys(spark, tables_dir):
    return RC.sample_keys(_trades(spark, tables_dir))


def feed_prechecks(spark, tables_dir):
    return RC.feed_prechecks(_trades(spark, tables_dir))


def reconcile_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pre-checks and the match funnel first, then one-to-one matching; breaks are written
    for review under ``out_dir`` (a new work folder by default)."""
    feed = _trades(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "reconcile")
    RC.missing_columns(feed, RC.FEED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/missing_columns")
    RC.feed_prechecks(feed).write.mode("overwrite").parquet(f"{out_dir}/prechecks")
    RC.match_funnel(feed).write.mode("overwrite").parquet(f"{out_dir}/funnel")
    result = RC.reconcile(feed)
    result.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    outcomes.filter(F.col("outcome") != "MATCH").write.mode("overwrite").parquet(f"{out_dir}/breaks")
    return outcomes


def break_causes(spark, tables_dir):
    """Each feed row without a partner in reconciliation, with the cause."""
    feed = _trades(spark, tables_dir)
    return RC.break_causes(feed, RC.reconcile(feed))


def reconcile_totals(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return RC.reconcile_totals(t.trade_feed, t.feed_config, t.feed_rules)


def write_psv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade narrative report written as pipe-separated text, read back as lines."""
    path = f"{new_work_dir(spark, 'psv')}/trade_narratives.psv"
    sinks.write_psv(_trades(spark, tables_dir).select("row_id", "side", "narrative"), path)
    return sinks.read_lines(spark, path)

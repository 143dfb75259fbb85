"""Listing, routing, pickup, entity-key and reconciliation jobs against reference SQL."""

from __future__ import annotations

import pytest
from oracle import diff

from feedlens.plans import ingest_jobs as J
from feedlens.plans.reference_sql import reference_sql

WITH_SQL = [
    "file_manifest", "route_by_pattern", "route_by_prefix", "route_by_stem", "detect_format",
    "with_business_date", "select_first_n", "stale_claims",
    "file_pickup_selection", "pickup_summary", "find_unique_keys", "dedupe_by_key",
    "split_valid_rows", "validate_keys", "conform_types", "parse_numbers", "strip_characters",
    "match_funnel", "sample_keys", "feed_prechecks", "reconcile_feeds", "write_psv", "select_whole_groups",
    "exclude_claimed", "parse_float_int", "break_causes", "reconcile_totals", "entity_history",
    "last_load_changes",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    problem = diff(getattr(J, name)(spark, tables), reference_sql(name), tables)
    assert problem is None, problem

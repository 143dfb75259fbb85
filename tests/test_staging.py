"""Copies of the newest archived files, from files written for the test."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from feedlens.sinks.staging import stage_latest_business_files

DAY = "archive/year=2026/month=03"


def listed(spark, root, names):
    return spark.createDataFrame([(f"{root}/{n}", n.rsplit("/", 1)[1]) for n in names], "path string, file_name string")


def test_files_are_copied_by_business_date(spark, tmp_path):
    names = [f"{DAY}/day=05/a_20260304.csv", f"{DAY}/day=05/b_2026-03-04.csv", f"{DAY}/day=05/again/a_20260304.csv",
             f"{DAY}/day=05/old_20260301.csv", f"{DAY}/day=04/a_20260304.csv", f"{DAY}/day=06/no_date.csv"]
    for n in names:
        (tmp_path / n).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / n).write_text(n)
    listing = listed(spark, tmp_path, [*names, names[1]])  # one is listed twice
    got = stage_latest_business_files(listing, f"{tmp_path}/staging", "2026-03-29").collect()
    assert sorted(r.path for r in got) == sorted(f"{tmp_path}/{n}" for n in [*names[:3], names[1]])
    staged = {str(p.relative_to(tmp_path / "staging")): p.read_text()
              for p in (tmp_path / "staging").rglob("*.csv")}
    folder = "business_date=2026-03-04"
    assert staged == {f"{folder}/a_20260304.csv": names[0], f"{folder}/b_2026-03-04.csv": names[1],
                      f"{folder}/2/a_20260304.csv": names[2]}
    assert all((tmp_path / n).exists() for n in names)


def test_a_missing_file_fails_and_an_empty_listing_does_not(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        stage_latest_business_files(listed(spark, tmp_path, [f"{DAY}/day=05/a_20260304.csv"]), f"{tmp_path}/s", "2026-03-29")
    assert stage_latest_business_files(listed(spark, tmp_path, []), f"{tmp_path}/s", "2026-03-29").isEmpty()

"""Copy selected files into a staging folder, in sub-folders by date."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.selection import latest_business_files
from feedlens.session import materialize, ship_package
from feedlens.sources.files import open_store


def copy_files(plan: pd.DataFrame) -> pd.DataFrame:
    """Copy each file from ``path`` to ``staged_path``. A repeated copy replaces what a failed attempt left."""
    sizes = []
    for source, target in zip(plan["path"], plan["staged_path"]):
        (store, s), (other, t) = open_store(source), open_store(target)
        other.create_dir(t.rsplit("/", 1)[0], recursive=True)
        pafs.copy_files(s, t, source_filesystem=store, destination_filesystem=other)
        sizes.append(other.get_file_info(t).size)
    return plan.assign(n_bytes=sizes)


def stage_files(files: DataFrame, staging: str, date: str = "business_date") -> DataFrame:
    """Copy ``files`` (path, file_name and a date) to ``<staging>/<date>=<its value>/<file name>``.

    The tasks copy, so the bytes do not pass through the driver. A file that is listed several times is copied once;
    of different files with one name and date, the second and later ones get a numbered folder of their own. A file
    that cannot be read fails the job. Returns path, staged_path and n_bytes of each copy.
    """
    ship_package(files.sparkSession)
    same_name = Window.partitionBy(date, "file_name").orderBy("path")
    number = F.row_number().over(same_name)
    plan = files.select("path", "file_name", date).distinct().select("path", F.concat(
        F.lit(f"{staging.rstrip('/')}/{date}="), F.col(date).cast("string"), F.lit("/"),
        F.when(number > 1, F.concat(number.cast("string"), F.lit("/"))).otherwise(""), "file_name").alias("staged_path"))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(copy_files, batches)

    tasks = 2 * files.sparkSession.sparkContext.defaultParallelism
    copied = plan.repartition(tasks, "path").mapInPandas(copy, "path string, staged_path string, n_bytes long")
    return materialize(copied, "staged-files")


def stage_latest_business_files(listing: DataFrame, staging: str, start, lookback_days: int = 90) -> DataFrame:
    """Stage the newest archive day's files of the latest business date.

    One row for each listed delivery of a staged file, see ``latest_business_files``, with ``staged_path``.
    """
    found = materialize(latest_business_files(listing, start, lookback_days), "business-files")
    return found.join(stage_files(found, staging).select("path", "staged_path"), "path")

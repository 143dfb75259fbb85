"""Spark session settings the operators assume, and a shared work folder.

All times are handled as ``timestamp_ntz`` and the session time zone is pinned
to UTC so that week truncation and epoch conversions do not depend on the
machine running the job.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging tables and stream state.

    It is read from ``spark.checkpoint.dir``. Only a local session may have none; a private folder is then created
    and set. On a cluster, executors could not see a folder of the driver's machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    name = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return name


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and continue from that copy.

    Used when several branches of one job read the same costly intermediate: it
    is computed once (an eager ``checkpoint()`` of an unpersisted plan would run
    it twice, once to count and once to save), the read-back plan carries real
    file sizes for the optimizer, and the copy survives the loss of executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run Python in tasks (``mapInPandas``, ``applyInPandas``) need
    the package on the executors, as ``spark-submit --py-files`` would put it.
    The package is zipped once per session on the driver and added with
    ``addPyFile``; Spark copies the archive to every executor itself, so a job
    works whatever folder the application was started from.
    """
    sc = spark.sparkContext
    if getattr(sc, "_feedlens_shipped", False):
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="feedlens-pyfiles-")
    archive = os.path.join(folder, "feedlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(package.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                z.write(f, str(f.relative_to(package.parent)))
    sc.addPyFile(archive)
    sc._feedlens_shipped = True

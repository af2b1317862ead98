"""Session helpers: UTC time, a builder for local runs, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Weeks start on Monday 00:00 UTC and day differences count UTC midnights, so
    every job calls this before it builds a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(app_name: str = "saaspulse", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session with neither set gets a fresh temporary folder of its
    own; on a cluster an unset folder is an error, because a machine-local path
    would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        sc = None
    if not folder and sc is not None:
        folder = sc.getCheckpointDir()
    if not folder:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = id(spark)
        if key not in _LOCAL_WORK_DIRS:
            _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="saaspulse-")
            if sc is not None:
                sc.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[key], "checkpoints"))
        folder = _LOCAL_WORK_DIRS[key]
    elif sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/saaspulse/{job_name}/{uuid.uuid4().hex}"

"""Session helpers: a tuned SparkSession and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time, so a cluster can
# set a high spark.sql.shuffle.partitions for its largest day and still get
# sensible tasks on small ones. The session time zone is pinned so no time
# conversion depends on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "shelfrank", **conf: str) -> SparkSession:
    """Build or reuse a session with the library's defaults; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context). Only a local-mode session with neither gets a private folder,
    which is then also set as its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return os.path.join(shared_folder(spark), "shelfrank", f"{label}-{uuid.uuid4().hex}")

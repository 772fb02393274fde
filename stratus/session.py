"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, turns sort-merge joins into broadcast joins only when a side's
# measured size is under the threshold, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stratus", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    ``stratus.work.dir`` wins when set, then ``spark.checkpoint.dir``, then the
    context's checkpoint folder. Only a local session may do without: it gets a
    fresh temporary folder. On a cluster executors would not see each other's
    files there, so a missing setting is an error.
    """
    for key in ("stratus.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="stratus-")
        log.warning("spark.checkpoint.dir is not set; using %s", folder)
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    spark.conf.set("stratus.work.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark) + "/stratus", *parts])

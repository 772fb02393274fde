"""A landing zone that bundles of station files arrive in, kept from run to run.

Each run unpacks only bundles it has not seen before and adds their station
files; files that landed earlier stay. Per key the file of the newest bundle is
the landed one (by modification time, then path), whatever order bundles are
given in. Superseded files are kept too, so the log of what each bundle changed
is a query over this history.

``bundles`` is written last and names its run. Files of a run that stopped
before that don't count, and the next run lands those bundles again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import archives, versions

SUFFIX, PREFIX = ".dly", "station_files/"


def land(bundles: DataFrame, folder: str) -> None:
    """Land the station files of new ``bundles`` in the landing zone at ``folder``.

    ``bundles`` has ``path``, ``modification_time`` and ``content`` or
    ``location`` (see :func:`archives.unpacked`). An invalid bundle is recorded
    with its problem and lands nothing. Of files with equal keys in one bundle
    the last counts.
    """
    spark, run = bundles.sparkSession, str(time.time_ns())
    known = versions.every(spark, f"{folder}/bundles")
    if known is not None:
        bundles = bundles.join(known.select("path", "modification_time"), ["path", "modification_time"], "left_anti")
    unpacked = versions.write(archives.unpacked(bundles), f"{folder}/unpacked")
    ends = unpacked.where("member_index < 0").select("path", "problem")
    arrived = bundles.select("path", "modification_time").join(ends, "path").withColumn("run", F.lit(run))

    members = archives.select_members(unpacked.where("member_index >= 0"), SUFFIX, PREFIX)
    last = members.groupBy("path", "key").agg(F.max("member_index").alias("member_index"))
    good = arrived.where("problem IS NULL").select("path", "modification_time", "run")
    chosen = members.join(last, ["path", "key", "member_index"], "left_semi").join(good, "path")
    columns = ("key", F.col("path").alias("archive"), "modification_time", "member_index", F.col("name").alias("member_name"))
    versions.write(chosen.select(*columns, "size", "sha256", "content", "run"), f"{folder}/files")
    versions.write(arrived, f"{folder}/bundles")


def bundle_history(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modification_time, problem`` of every bundle that arrived; the problem is NULL for valid ones."""
    return versions.every(spark, f"{folder}/bundles").drop("version")


def file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every station file that ever landed, superseded ones included."""
    done = bundle_history(spark, folder).select(F.col("path").alias("archive"), "run")
    return versions.every(spark, f"{folder}/files").drop("version").join(done, ["archive", "run"], "left_semi")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed station file of each key: key, archive, member_index, member_name, size, sha256, content."""
    files = file_history(spark, folder)
    # Only keys and times are compared; contents are read once their bundle has won.
    newest = files.groupBy("key").agg(F.max(F.struct("modification_time", "archive")).alias("newest")).select("key", "newest.archive")
    return files.join(newest, ["key", "archive"], "left_semi").select(
        "key", "archive", "member_index", "member_name", "size", "sha256", "content"
    )


def rejected_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles that are no complete archives, and why."""
    return bundle_history(spark, folder).where("problem IS NOT NULL").select("path", "problem")


def landing_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each bundle added, changed and left alone, and what had landed after it.

    A window over the versions of each key compares checksums, never contents.
    The running totals order one row per bundle.
    """
    versions_of_key = Window.partitionBy("key").orderBy("modification_time", "archive")
    before, size_before = F.lag("sha256").over(versions_of_key), F.lag("size", 1, 0).over(versions_of_key)
    steps = file_history(spark, folder).select(
        F.col("archive").alias("path"), "sha256", before.alias("before"), (F.col("size") - size_before).alias("more")
    )
    changes = steps.groupBy("path").agg(
        F.count_if(F.col("before").isNull()).alias("new_files"),
        F.count_if(F.col("before") != F.col("sha256")).alias("changed_files"),
        F.count_if(F.col("before") == F.col("sha256")).alias("unchanged_files"),
        F.sum("more").alias("more"),
    )
    log = bundle_history(spark, folder).join(changes, "path", "left").fillna(0)
    so_far = Window.orderBy("modification_time", "path").rowsBetween(Window.unboundedPreceding, 0)
    return log.select(
        "path",
        F.col("problem").isNull().alias("valid"),
        "new_files",
        "changed_files",
        "unchanged_files",
        F.sum("new_files").over(so_far).alias("landed_files"),
        F.sum("more").over(so_far).alias("landed_bytes"),
    )

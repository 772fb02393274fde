"""Tables that are written anew each time, every write to a folder of its own.

A version counts once Spark has left its ``_SUCCESS`` file there, so a write
that stops part way changes nothing, and frames that read an older version stay
readable. Versions are ordered by number. Old ones stay until their folder is
removed.
"""

from __future__ import annotations

import re
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version="


def complete(spark: SparkSession, path: str, table: str = "") -> list[int]:
    """Numbers of the complete versions under ``path``, oldest first.

    With ``table`` a version is a folder of tables, complete when that one is.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = path_of("/".join([path, VERSION + "*", *([table] if table else []), "_SUCCESS"]))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(re.search(f"{VERSION}([0-9]+)", s.getPath().toString())[1]) for s in found or ())


def new_folder(spark: SparkSession, path: str, table: str = "") -> str:
    """The folder of the next version: later than every complete one."""
    return f"{path}/{VERSION}{max([time.time_ns(), *(n + 1 for n in complete(spark, path, table))])}"


def write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and read it back."""
    folder = new_folder(df.sparkSession, path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, None before the first."""
    found = complete(spark, path)
    return spark.read.parquet(f"{path}/{VERSION}{found[-1]}") if found else None


def every(spark: SparkSession, path: str) -> DataFrame | None:
    """All complete versions together, with their number in ``version``; None before the first."""
    found = complete(spark, path)
    if not found:
        return None
    return spark.read.option("basePath", path).parquet(*(f"{path}/{VERSION}{n}" for n in found))


def replace(rows: DataFrame, path: str, keys: list[str], touched: DataFrame | None = None) -> None:
    """Give ``keys`` the new ``rows`` in the table at ``path``; all other keys keep theirs.

    ``touched`` lists keys to replace; those without new rows vanish. Without it
    the keys of ``rows`` are replaced. Only the new rows are written.
    """
    if touched is not None:
        marks = touched.select(*keys).distinct().withColumn("_gone", F.lit(True))
        rows = rows.withColumn("_gone", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    else:
        rows = rows.withColumn("_gone", F.lit(False))
    rows.write.parquet(new_folder(rows.sparkSession, path))


def current(spark: SparkSession, path: str, keys: list[str], few: bool = False) -> DataFrame | None:
    """The rows of each key from the newest version that replaced it; NULL is a key like any other.

    With ``few`` keys, such as those of stations or files, every task gets the
    list of them, and the rows stay where they are read.
    """
    rows = every(spark, path)
    if rows is None:
        return None
    last = rows.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max("version").alias("_version"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    kept = rows.join(F.broadcast(last) if few else last, same & (F.col("version") == F.col("_version")), "left_semi")
    return kept.where("NOT _gone").drop("_gone", "version")

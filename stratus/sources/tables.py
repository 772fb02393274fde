"""Readers for the input tables and for station files on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import INPUT_SCHEMAS, STATION_LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` as Parquet, with its declared schema when known."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


# Number of tasks that decode station lines, for tables stored in a few large
# row groups, which Spark can't split. Unset, a task decodes what it reads.
LINE_TASKS_SETTING = "stratus.lines.tasks"


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw monthly station lines: file_name, landed_at, line_no, value."""
    lines = read_table(spark, folder, "station_lines")
    tasks = spark.conf.get(LINE_TASKS_SETTING, None)
    return lines.repartition(int(tasks)) if tasks else lines


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.dly") -> DataFrame:
    """Lines of all station files in ``folder``, one row each: ``file_name`` and ``value``.

    The folder may lie on any file system that Spark reads. Only names that match
    ``pattern``, with its letter case, are read. Lines end at '\\n', '\\r\\n' or
    '\\r', and a byte-order mark at the start of a file is skipped. Large files
    are read by several tasks.
    """
    files = spark.read.option("pathGlobFilter", pattern).text(folder)
    return files.select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_station_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Station files as station-line rows: file_name, landed_at, line_no, value.

    Each file is read whole (station files are a few megabytes at most) so
    that its lines can be numbered; ``landed_at`` is the file's modification
    time. Lines split at '\\n', '\\r\\n' or '\\r'; a final line end adds no
    line and an empty file gives no rows.
    """
    files = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )
    return text_to_lines(files, "value").select(*STATION_LINES.fieldNames())


def text_to_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Split a whole-file text column into numbered lines.

    Keeps the other columns and adds ``line_no`` (1-based) and ``value``.
    """
    body = F.regexp_replace(F.col(text_col), "(\r\n|\r|\n)\\z", "")
    parts = F.when(F.length(F.col(text_col)) > 0, F.split(body, "\r\n|\r|\n"))
    keep = [c for c in df.columns if c != text_col]
    return df.select(*keep, F.posexplode(parts).alias("pos", "value")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )

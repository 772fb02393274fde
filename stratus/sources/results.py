"""Result-table writers and readers.

Tables are folders in a columnar format (Parquet by default; any Spark format
name works, e.g. ``json`` or a connector's name with its options). ``replace``
overwrites the whole table, so re-running a job after a failure leaves the
same table as one clean run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path``; ``overwrite`` replaces the table, ``append`` adds rows."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def write_results(tables: Mapping[str, DataFrame], folder: str, fmt: str = "parquet", **options) -> None:
    """Replace each named table under ``folder``, one after another."""
    for name, df in tables.items():
        write_table(df, table_location(folder, name), "overwrite", fmt, **options)


def read_result(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None, fmt: str = "parquet", **options
) -> DataFrame:
    """Full scan of one result table, with its declared schema when given."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_location(folder, name))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name and rows for each named table, as one small DataFrame."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

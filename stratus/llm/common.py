"""Helpers shared by the training-data operators: words, table reads, written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

# ASCII white space: the only characters that separate words.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: maximal runs of characters that are not ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def ascii_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8 with A-Z in lower case, split like :func:`words`."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def written(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage: later steps survive the loss of any executor
    without computing ``df`` again.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(path)

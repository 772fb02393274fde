"""Runs of consecutive heat or cold anomaly days per station.

Hot (or cold) readings are first reduced to one row per (station, date), which
bounds every station's rows by the days on its record however often its lines repeat.
Runs are then found with the gaps-and-islands rule: within a station, dates of
one run share ``date - row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import COLD_CLASSES, HEAT_CLASSES
from .anomalies import of_classes


def _spells(
    scored: DataFrame,
    element: str,
    classes: tuple[str, ...],
    extreme: str,
    min_days: int,
    peak: str,
) -> DataFrame:
    days = (
        of_classes(scored.where((F.col("element") == element) & F.col("date").isNotNull()), classes)
        .groupBy("station_id", "date")
        .agg(
            F.max((F.col("anomaly_type") == extreme).cast("int")).alias("extreme"),
            (F.max if peak == "max" else F.min)("anomaly").alias("peak"),
        )
    )
    order = Window.partitionBy("station_id").orderBy("date")
    island = F.date_sub(F.col("date"), F.row_number().over(order))
    runs = days.withColumn("_island", island).groupBy("station_id", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.sum("extreme").cast("int").alias("extreme_days"),
        (F.max if peak == "max" else F.min)("peak").alias(f"{peak}_anomaly"),
    )
    return runs.where(F.col("days") >= min_days).drop("_island")


def heat_spells(scored: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a heat or extreme-heat TMAX reading."""
    return _spells(scored, "TMAX", HEAT_CLASSES, "extreme_heat", min_days, "max")


def cold_spells(scored: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a cold or extreme-cold TMIN reading."""
    return _spells(scored, "TMIN", COLD_CLASSES, "extreme_cold", min_days, "min")


def hot_days(scored: DataFrame) -> DataFrame:
    """The dated TMAX readings that were heat or extreme heat: all that heat spells are made of."""
    return of_classes(scored.where((F.col("element") == "TMAX") & F.col("date").isNotNull()), HEAT_CLASSES)

"""Decode raw station lines into records, daily values and observations.

Every operator reads the line column once: the 31 day slots are sliced into one
array and exploded, where a line-per-day union would rescan the input 31 times.
Element filters run before the explode so unwanted lines are never expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions import fixed_width as fw
from ..schemas import OBSERVED_ELEMENTS, TEMPERATURE_ELEMENTS


def _header(line: Column) -> list[Column]:
    return [
        fw.station_id(line).alias("station_id"),
        fw.year(line).alias("year"),
        fw.month(line).alias("month"),
        fw.element(line).alias("element"),
    ]


def parse_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per line: station_id, year, month, element, values ARRAY<INT>[31].

    Empty and short lines stay, with the parts they have; -9999 is kept and
    unreadable slots are NULL.
    """
    line = F.col(value_col)
    return lines.select(*_header(line), fw.day_values(line).alias("values"))


def explode_days(
    lines: DataFrame,
    value_col: str = "value",
    elements: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    drop_flagged: bool = False,
    together: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """One row per line and day holding a value other than -9999.

    Columns: ``keep`` columns of the input, station_id, year, month, day,
    element, value (raw INT in tenths). ``elements`` restricts lines before
    exploding. With ``drop_flagged`` a day whose quality flag is set (not
    blank) counts as missing. ``together`` names header columns: lines that
    agree in them go to one of ``tasks`` tasks before their days are exploded,
    so that grouping days by these columns and others shuffles nothing more.
    """
    line = F.col(value_col)
    df = lines.select(*keep, *_header(line), fw.field_bytes(line).alias("_fields"))
    if elements is not None:
        df = df.where(F.col("element").isin(*elements))
    if together:
        df = df.repartition(*([tasks] if tasks else []), *together)
    df = df.select(*keep, "station_id", "year", "month", "element", "_fields", F.explode(fw.day_index()).alias("_i"))
    if drop_flagged:
        df = df.where(fw.qflag_at(F.col("_fields"), F.col("_i")).isin("", " "))
    # A slot holds a reading when it is an integer field other than -9999. It comes out of
    # a one-element array, so that it is read once, before the filter, and not again in it.
    days = df.select(
        *keep,
        "station_id",
        "year",
        "month",
        (F.col("_i") + 1).cast("int").alias("day"),
        "element",
        F.explode(F.array(fw.value_at(F.col("_fields"), F.col("_i")))).alias("value"),
    )
    return days.where(F.col("value") != fw.MISSING_VALUE)


def daily_values(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every element's non-missing day values: station_id, year, month, day, element, value."""
    return explode_days(lines, value_col)


def with_measures(days: DataFrame) -> DataFrame:
    """Add date, temperature and precipitation (units, not tenths) to daily values."""
    tenths = F.col("value") / 10.0
    return days.withColumns(
        {
            "date": calendar.calendar_date(F.col("year"), F.col("month"), F.col("day")),
            "temperature": F.when(F.col("element").isin(*TEMPERATURE_ELEMENTS), tenths),
            "precipitation": F.when(F.col("element") == "PRCP", tenths),
        }
    )


OBSERVATION_COLUMNS = (
    "station_id",
    "date",
    "year",
    "month",
    "day",
    "element",
    "temperature",
    "precipitation",
)


def observation_values(
    lines: DataFrame,
    value_col: str = "value",
    drop_flagged: bool = False,
    keep: Sequence[str] = (),
    together: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Observations that also carry the raw integer ``value`` for exact statistics."""
    days = explode_days(lines, value_col, OBSERVED_ELEMENTS, keep, drop_flagged, together, tasks)
    return with_measures(days).select(*keep, *OBSERVATION_COLUMNS, "value")


def observations(lines: DataFrame, value_col: str = "value", drop_flagged: bool = False) -> DataFrame:
    """Daily TMAX, TMIN and PRCP observations in the public column layout.

    Impossible dates keep their row with a NULL ``date``; repeated lines give
    repeated rows.
    """
    return observation_values(lines, value_col, drop_flagged).select(*OBSERVATION_COLUMNS)


def public_observations(obs: DataFrame) -> DataFrame:
    return obs.select(*OBSERVATION_COLUMNS)


def sample_lines(lines: DataFrame, fraction: float = 0.13, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of whole rows.

    A row is kept when a 64-bit hash of the seed and all its columns falls
    below ``fraction`` of the hash range, so equal rows are kept or dropped
    together, the choice does not depend on partitioning, and the filter
    needs no shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in lines.columns])
    # Map the signed 64-bit hash to [0, 1).
    unit = (h.cast("double") + 9.223372036854775808e18) / 1.8446744073709551616e19
    return lines.where(unit < fraction)

"""Climate indices, records, seasonal extremes, baseline coverage and heavy-rain scores.

Readings are first reduced to one row per station and day (or per baseline
key), so stations whose lines repeat cost no more than others in later steps.
Values are compared in raw tenths, so equal readings are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import decade
from ..schemas import BASELINE_FIRST_YEAR, BASELINE_KEYS
from .anomalies import in_period

WET_DAY_TENTHS = 10


def season_of(month: Column) -> Column:
    """Meteorological season by calendar month; NULL for a month outside 1-12."""
    return (
        F.when(month.isin(12, 1, 2), "DJF")
        .when(month.between(3, 5), "MAM")
        .when(month.between(6, 8), "JJA")
        .when(month.between(9, 11), "SON")
    )


def season_extremes(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Extreme heat and cold readings per (decade, season); December counts with its own year.

    ``weight`` names the readings a row stands for, one without it.
    """
    readings = F.col(weight) if weight else F.lit(1)
    rows = scored.withColumns({"decade": decade(F.col("year")), "season": season_of(F.col("month"))})
    count = lambda kind: F.sum(F.when(F.col("anomaly_type") == kind, readings).otherwise(0)).cast("long").alias(kind)
    return rows.where(F.col("season").isNotNull()).groupBy("decade", "season").agg(count("extreme_heat"), count("extreme_cold"))


def baseline_coverage(obs: DataFrame, min_values: int = 10) -> DataFrame:
    """Per station: calendar-day keys, and how many have ``min_values`` different baseline years.

    Each key keeps one bit per baseline year, so repeated lines count once and
    a key's state stays one number.
    """
    year = F.col("year")
    bit = F.when(in_period(year), F.call_function("shiftleft", F.lit(1), year - BASELINE_FIRST_YEAR))
    keys = (
        obs.where(F.col("element").isin("TMAX", "TMIN") & F.col("date").isNotNull())
        .groupBy(*BASELINE_KEYS)
        .agg(F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).alias("years"))
    )
    out = keys.groupBy("station_id").agg(F.count("*").alias("keys"), F.count_if(F.col("years") >= min_values).alias("supported_keys"))
    return out.withColumn("supported_share", F.col("supported_keys") / F.col("keys"))


def precipitation_scores(obs: DataFrame) -> DataFrame:
    """PRCP readings whose station and calendar day have a wet-day 90th percentile, and whether they exceed it.

    The percentile lies on a tenth between two raw values, so ten times it is a
    whole number and the comparison is exact.
    """
    rain = obs.where(F.col("element") == "PRCP")
    key = ["station_id", "month", "day"]
    wet = rain.where(in_period(F.col("year")) & (F.col("value") >= WET_DAY_TENTHS))
    p90 = wet.groupBy(*key).agg(F.round(F.percentile("value", F.lit(0.9)) * 10).cast("long").alias("_p90"))
    return rain.join(p90, key).select(
        "station_id",
        "date",
        "year",
        "month",
        "day",
        "precipitation",
        (F.col("_p90") / 100.0).alias("p90"),
        (F.col("value").cast("long") * 10 > F.col("_p90")).alias("above"),
    )


def heavy_rain_shares(scores: DataFrame) -> DataFrame:
    """Per station and decade: scored readings and the share above their 90th percentile."""
    out = scores.groupBy("station_id", decade(F.col("year")).alias("decade")).agg(
        F.count("*").alias("readings"), F.count_if("above").alias("above_p90")
    )
    return out.withColumn("share_above", F.col("above_p90") / F.col("readings"))


def station_days(obs: DataFrame) -> DataFrame:
    """One row per station and real date: greatest TMAX, least TMIN and greatest PRCP, in tenths."""
    of = lambda element: F.when(F.col("element") == element, F.col("value"))
    return (
        obs.where(F.col("date").isNotNull())
        .groupBy("station_id", "year", "month", "day", "date")
        .agg(F.max(of("TMAX")).alias("tmax"), F.min(of("TMIN")).alias("tmin"), F.max(of("PRCP")).alias("prcp"))
    )


def climate_indices(obs: DataFrame) -> DataFrame:
    """Frost, ice and summer days, tropical nights, heavy rain and longest dry spell per station and year.

    An index is NULL when its element has no reading that year. A date without
    a precipitation reading ends a dry spell.
    """
    tmax, tmin, prcp = F.col("tmax"), F.col("tmin"), F.col("prcp")
    dry = F.coalesce(prcp < WET_DAY_TENTHS, F.lit(False))
    # Dry dates of one spell share the date less the number of dry dates so far.
    so_far = F.sum(dry.cast("int")).over(Window.partitionBy("station_id", "year").orderBy("date"))
    spell = F.when(dry, F.date_sub("date", so_far.cast("int")))
    counts = {
        "tmax_days": (tmax.isNotNull(), None),
        "tmin_days": (tmin.isNotNull(), None),
        "prcp_days": (prcp.isNotNull(), None),
        "frost_days": (tmin < 0, "tmin_days"),
        "tropical_nights": (tmin > 200, "tmin_days"),
        "ice_days": (tmax < 0, "tmax_days"),
        "summer_days": (tmax > 250, "tmax_days"),
        "heavy_rain_days": (prcp >= 100, "prcp_days"),
    }
    spells = (
        station_days(obs)
        .withColumn("_spell", spell)
        .groupBy("station_id", "year", "_spell")
        .agg(*(F.count_if(test).alias(name) for name, (test, _) in counts.items()), F.max(prcp).alias("_wettest"), F.count("_spell").alias("_dry"))
    )
    years = spells.groupBy("station_id", "year").agg(
        *(F.sum(name).cast("int").alias(name) for name in counts), F.max("_wettest").alias("_wettest"), F.max("_dry").cast("int").alias("_dry")
    )
    return years.select(
        "station_id",
        "year",
        *(F.col(name) if base is None else F.when(F.col(base) > 0, F.col(name)).alias(name) for name, (_, base) in counts.items()),
        (F.col("_wettest") / 10.0).alias("wettest_day_mm"),
        F.when(F.col("prcp_days") > 0, F.col("_dry")).alias("longest_dry_spell"),
    )


def daily_records(obs: DataFrame) -> DataFrame:
    """Per decade: station dates above every earlier TMAX, or below every earlier TMIN, of their calendar day."""
    before = Window.partitionBy("station_id", "month", "day").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    days = station_days(obs).withColumns(
        {"high": F.col("tmax") > F.max("tmax").over(before), "low": F.col("tmin") < F.min("tmin").over(before)}
    )
    out = days.groupBy(decade(F.col("year")).alias("decade")).agg(
        F.count_if("high").alias("record_highs"), F.count_if("low").alias("record_lows")
    )
    return out.where("record_highs + record_lows > 0").withColumn(
        "record_ratio", F.when(F.col("record_lows") > 0, F.col("record_highs") / F.col("record_lows"))
    )


def annual_anomalies(scored: DataFrame, element: str = "TMAX") -> DataFrame:
    """Mean anomaly of ``element`` per (station_id, year), over readings that have one."""
    known = (F.col("element") == element) & F.col("year").isNotNull()
    annual = scored.where(known).groupBy("station_id", "year").agg(F.avg("anomaly").alias("annual"))
    return annual.where(F.col("annual").isNotNull())


def breakpoints(annual: DataFrame, min_years: int = 10) -> DataFrame:
    """Per station: the most likely break in its annual series, by the standard normal homogeneity test.

    With z the standardised series, T(k) = k mean(first k z)^2 + (n-k) mean(other z)^2.
    The greatest T wins, the earliest year where several tie; the break lies after
    ``break_year``. A constant series has no break, and the three columns that
    describe it are NULL. Running sums hold one row per year of a station.
    """
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    a = F.col("annual")
    series = annual.withColumns(
        {
            "years": F.count("*").over(station),
            "mean": F.avg(a).over(station),
            "deviation": F.stddev_samp(a).over(station),
            "range": F.max(a).over(station) - F.min(a).over(station),
        }
    ).where(F.col("years") >= min_years)
    z = F.when(F.col("range") > 1e-9, (a - F.col("mean")) / F.col("deviation"))
    sums = series.withColumn("z", z).withColumns(
        {
            "k": F.count("*").over(so_far),
            "left": F.sum("z").over(so_far),
            "all": F.sum("z").over(station),
            "before": F.sum(a).over(so_far),
            "total": F.sum(a).over(station),
        }
    )
    k, others = F.col("k"), F.col("years") - F.col("k")
    t = F.when(others > 0, F.col("left") ** 2 / k + (F.col("all") - F.col("left")) ** 2 / others)
    tested = sums.withColumn("t", t).withColumn("greatest", F.max("t").over(station))
    shift = F.when(others > 0, (F.col("total") - F.col("before")) / others - F.col("before") / k)
    wins = F.col("t") >= F.col("greatest") * (1 - 1e-9)
    best = F.min(F.when(wins, F.struct("year", shift.alias("shift"))))
    return tested.groupBy("station_id").agg(
        F.first("years").alias("years"), F.first("greatest").alias("test_statistic"), best.alias("best")
    ).select("station_id", "years", "test_statistic", F.col("best.year").alias("break_year"), F.col("best.shift").alias("shift"))

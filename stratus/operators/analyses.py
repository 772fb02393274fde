"""Aggregations over scored readings and observations.

Count-style analyses accept either row-level scores or a classified histogram;
``weight`` names the column holding how many readings a row stands for (the
histogram's ``cnt``), or is None for one reading per row. ``by`` adds grouping
columns such as ``station_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import stats
from ..functions.calendar import decade
from ..schemas import COLD_CLASSES, HEAT_CLASSES, TEMPERATURE_ELEMENTS


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("long") if weight else F.lit(1).cast("long")


def with_decade(df: DataFrame) -> DataFrame:
    return df.withColumn("decade", decade(F.col("year")))


def class_counts(
    scored: DataFrame,
    by: Sequence[str | Column] = (),
    weight: str | None = None,
    scored_only: bool = False,
    period: str = "decade",
) -> DataFrame:
    """Readings per (*by, period, anomaly_type); empty pairs are absent.

    ``period`` is ``decade`` (derived from year) or any existing column such
    as ``month``. With ``scored_only`` rows without a z-score are left out.
    Conditions on scores are applied inside the aggregate and empty groups
    dropped after it, so no predicate is pushed back into the scoring
    projections.
    """
    df = with_decade(scored) if period == "decade" else scored
    w = _weight(weight)
    if scored_only:
        w = F.when(F.col("z_score").isNotNull(), w).otherwise(0)
    counts = df.groupBy(*by, period, "anomaly_type").agg(F.sum(w).alias("count"))
    return counts.where(F.col("count") > 0) if scored_only else counts


def month_classes(scored: DataFrame) -> DataFrame:
    """Scored readings summed by station, month, element and class.

    ``readings`` counts them, ``value`` is the sum of their tenths and
    ``anomaly`` their mean anomaly, so that with ``readings`` as weight these few
    rows serve the analyses as the readings do.
    """
    return scored.groupBy("station_id", "year", "month", "element", "anomaly_type").agg(
        F.count("*").alias("readings"),
        F.sum(F.col("value").cast("long")).alias("value"),
        F.avg("anomaly").alias("anomaly"),
    )


def heat_cold_comparison(scored: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per (*by, decade) with at least one event: event counts and mean anomalies of each side."""
    w = _weight(weight)
    heat = F.col("anomaly_type").isin(*HEAT_CLASSES)
    cold = F.col("anomaly_type").isin(*COLD_CLASSES)
    df = with_decade(scored)
    out = df.groupBy(*by, "decade").agg(
        F.sum(F.when(heat, w).otherwise(0)).alias("heat_events"),
        F.sum(F.when(cold, w).otherwise(0)).alias("cold_events"),
        (F.sum(F.when(heat, w * F.col("anomaly"))) / F.sum(F.when(heat, w))).alias("avg_heat_anomaly"),
        (F.sum(F.when(cold, w * F.col("anomaly"))) / F.sum(F.when(cold, w))).alias("avg_cold_anomaly"),
    )
    return out.where((F.col("heat_events") + F.col("cold_events")) > 0)


def station_months(obs: DataFrame, weight: str | None = None) -> DataFrame:
    """Per (station_id, year, month): mean TMAX and total PRCP.

    Means and sums come from the exact integer tenths; a TMIN-only month is a
    row with both measures NULL. With ``weight`` a row's value is the sum of its readings.
    """
    tmax = F.when(F.col("element") == "TMAX", F.col("value").cast("long"))
    readings = F.sum(F.when(tmax.isNotNull(), _weight(weight)))
    prcp = F.when(F.col("element") == "PRCP", F.col("value").cast("long"))
    return obs.groupBy("station_id", "year", "month").agg(
        (F.sum(tmax) / (readings * 10.0)).alias("avg_tmax"),
        (F.sum(prcp) / 10.0).alias("total_precip"),
    )


def complete_pairs(months: DataFrame) -> DataFrame:
    """Station-months that have both a mean TMAX and a precipitation total."""
    return months.where(F.col("avg_tmax").isNotNull() & F.col("total_precip").isNotNull())


def temp_precip_corr(complete: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r of (avg_tmax, total_precip) and n_samples, overall or per ``by``."""
    return complete.groupBy(*by).agg(
        stats.pearson("avg_tmax", "total_precip").alias("correlation"),
        F.count("*").alias("n_samples"),
    )


def yearly_climate(complete: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per year: unweighted mean of monthly means, sum of monthly totals."""
    return complete.groupBy(*by, "year").agg(
        F.avg("avg_tmax").alias("yearly_avg_temp"),
        F.sum("total_precip").alias("yearly_total_precip"),
    )


def correlation_summary(corr: DataFrame, scope: str = "global") -> DataFrame:
    """Scope label, r, two-sided p-value, sample size and a worded interpretation."""
    r, n = F.col("correlation"), F.col("n_samples")
    return corr.select(
        F.lit(scope).alias("analysis"),
        r.alias("correlation"),
        stats.t_test_p_value(r, n).alias("p_value"),
        n.alias("n_samples"),
        stats.strength_words(r).alias("interpretation"),
    )


def warming_trend(months: DataFrame, min_years: int = 10) -> DataFrame:
    """Per station: OLS slope of annual mean TMAX on year, in degrees per decade."""
    annual = (
        months.where(F.col("avg_tmax").isNotNull() & F.col("year").isNotNull())
        .groupBy("station_id", "year")
        .agg(F.avg("avg_tmax").alias("annual"))
    )
    return (
        annual.groupBy("station_id")
        .agg(
            F.count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope(F.col("annual"), F.col("year").cast("double")) * 10.0).alias("slope_per_decade"),
        )
        .where(F.col("years") >= min_years)
    )


def approx_stations(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (decade, element): HyperLogLog estimate of distinct stations and the exact row count."""
    df = with_decade(obs.where(F.col("year").isNotNull()))
    return df.groupBy("decade", "element").agg(
        F.approx_count_distinct("station_id", rsd).alias("stations"),
        F.count("*").alias("rows"),
    )


def stations_per_year(obs: DataFrame) -> DataFrame:
    """Per year: stations reporting TMAX, PRCP and both (exact, two-level aggregation)."""
    per_station = (
        obs.where(F.col("year").isNotNull())
        .groupBy("year", "station_id")
        .agg(
            F.max((F.col("element") == "TMAX").cast("int")).alias("t"),
            F.max((F.col("element") == "PRCP").cast("int")).alias("p"),
        )
    )
    return per_station.groupBy("year").agg(
        F.sum("t").cast("long").alias("tmax_stations"),
        F.sum("p").cast("long").alias("prcp_stations"),
        F.sum(F.col("t") * F.col("p")).cast("long").alias("both_stations"),
    )


def yearly_mean_anomaly(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Per (year, element) of TMAX/TMIN: mean anomaly, readings and distinct stations."""
    w = _weight(weight)
    df = scored.where(
        F.col("anomaly").isNotNull() & F.col("year").isNotNull() & F.col("element").isin(*TEMPERATURE_ELEMENTS)
    )
    per_station = df.groupBy("year", "element", "station_id").agg(
        F.sum(w * F.col("anomaly")).alias("a"), F.sum(w).alias("r")
    )
    return per_station.groupBy("year", "element").agg(
        (F.sum("a") / F.sum("r")).alias("mean_anomaly"),
        F.sum("r").cast("long").alias("rows"),
        F.count("*").alias("stations"),
    )


def top_heat_stations(scored: DataFrame, since: int = 2000, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` stations with most heat events from ``since`` on; ties by station_id."""
    heat = F.when(F.col("anomaly_type").isin(*HEAT_CLASSES), _weight(weight)).otherwise(0)
    counts = (
        scored.where(F.col("year") >= since)
        .groupBy("station_id")
        .agg(F.sum(heat).cast("long").alias("heat_events"))
        .where(F.col("heat_events") > 0)
    )
    order = [F.col("heat_events").desc(), F.col("station_id").asc()]
    top = counts.orderBy(*order).limit(k)
    # The ranked frame holds at most k rows, so one window partition is fine.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "station_id", "heat_events")


def station_records(obs: DataFrame) -> DataFrame:
    """Per station: highest TMAX and lowest TMIN ever, each with its earliest date."""
    df = obs.where(F.col("date").isNotNull() & F.col("element").isin(*TEMPERATURE_ELEMENTS))
    t, d = F.col("temperature"), F.col("date")
    is_max = F.col("element") == "TMAX"
    is_min = F.col("element") == "TMIN"
    return df.groupBy("station_id").agg(
        F.max(F.when(is_max, t)).alias("record_high"),
        F.min_by(d, F.when(is_max, F.struct((-t).alias("t"), d.alias("d")))).alias("high_date"),
        F.min(F.when(is_min, t)).alias("record_low"),
        F.min_by(d, F.when(is_min, F.struct(t.alias("t"), d.alias("d")))).alias("low_date"),
    )


def z_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (decade, element): n and approximate 1st, 25th, 50th, 75th, 99th z percentiles.

    ``percentile_approx`` is a mergeable sketch, so groups are summarised
    partially on each task; its rank error is at most n / accuracy.
    """
    df = with_decade(scored.where(F.col("z_score").isNotNull() & F.col("year").isNotNull()))
    q = F.percentile_approx("z_score", [0.01, 0.25, 0.5, 0.75, 0.99], accuracy)
    return df.groupBy("decade", "element").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "decade",
        "element",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p01", "p25", "p50", "p75", "p99"))],
    )

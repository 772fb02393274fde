"""Calendar-day baseline, anomaly scoring and classification.

Two physical routes give the same classes:

* Row level (:func:`score_anomalies`): every observation left-joined to the
  baseline on (station_id, month, day, element). The baseline has at most one
  row per station and calendar day and element; the join strategy is left to
  adaptive execution, which broadcasts the baseline only when its measured size
  is under the broadcast threshold and splits skewed keys otherwise.
* Histogram (:func:`classified_histogram`): observations are first counted
  per (key, year, value). Partial aggregation collapses repeated readings
  before the shuffle, so a station whose lines repeat thousands of times
  costs one row per distinct reading, and the rows of one key are bounded by
  the readings on record. The baseline moments are then window sums over each
  key's rows: the histogram is read once, shuffled once by key, and never
  joined. Count-style analyses use this route.

The row-level route computes baseline statistics once per key before the
join, so the per-reading work after it is a subtraction, a division and the
class test. The exact decimal terms of the class test are evaluated only for
readings whose z lies near a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify
from ..functions import fixed_width as fw
from ..schemas import (
    BASELINE_FIRST_YEAR,
    BASELINE_KEYS,
    BASELINE_LAST_YEAR,
    COLD_CLASSES,
    HEAT_CLASSES,
    OBSERVED_ELEMENTS,
    RECENT_SINCE,
    TEMPERATURE_ELEMENTS,
)
from . import decode

DAYS_PER_LINE = fw.DAYS_PER_LINE

ANOMALY_COLUMNS = (
    "station_id",
    "date",
    "year",
    "month",
    "element",
    "temperature",
    "avg_temperature",
    "stddev_temperature",
    "anomaly",
    "z_score",
    "anomaly_type",
)


def in_period(year: Column, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> Column:
    return year.between(first, last)


def baseline_moments(obs: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> DataFrame:
    """Per (station_id, month, day, element): n, s, q of the raw values in the period.

    ``obs`` must carry the raw ``value``. NULL keys form their own groups.
    """
    v = F.col("value").cast("long")
    return (
        obs.where(in_period(F.col("year"), first, last))
        .groupBy(*BASELINE_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.sum(v).alias("s"),
            F.sum(v * v).alias("q"),
        )
    )


def _is_temperature(element: Column) -> Column:
    return element.isin(*TEMPERATURE_ELEMENTS)


def baseline_stats(moments: DataFrame) -> DataFrame:
    """Per-key statistics from moments, computed once per key rather than per reading.

    Keys, n, s, the public avg_temperature, avg_precipitation and
    stddev_temperature, and ``nv`` (exact, for threshold ties).
    """
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    temp = _is_temperature(F.col("element"))
    return moments.select(
        *BASELINE_KEYS,
        "n",
        "s",
        F.when(temp, classify.mean_tenths(n, s)).alias("avg_temperature"),
        F.when(F.col("element") == "PRCP", classify.mean_tenths(n, s)).alias("avg_precipitation"),
        F.when(temp, classify.stddev_tenths(n, s, q)).alias("stddev_temperature"),
        F.when(temp & (n >= 2), classify.tie_scale(n, s, q)).alias("nv"),
    )


def build_baseline(obs: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> DataFrame:
    """Per station, calendar day and element: mean temperature, mean precipitation, sample deviation."""
    return baseline_stats(baseline_moments(obs, first, last)).select(
        *BASELINE_KEYS, "avg_temperature", "avg_precipitation", "stddev_temperature"
    )


def score_with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join rows (keys, ``value``, ``temperature``) to baseline statistics and classify.

    NULL keys never match; unmatched rows keep NULL baseline columns and are
    normal. Adds avg_temperature, stddev_temperature, anomaly, z_score,
    anomaly_type; the helper columns n, s, nv stay for callers to drop.
    """
    joined = with_scores(df.join(stats.drop("avg_precipitation"), on=list(BASELINE_KEYS), how="left"))
    return classify.with_anomaly_class(joined, "value", "n", "s", "nv", "z_score")


def with_scores(joined: DataFrame) -> DataFrame:
    """Add anomaly and z_score to rows that carry the mean and deviation of their key."""
    joined = joined.withColumn("anomaly", F.col("temperature") - F.col("avg_temperature"))
    return joined.withColumn("z_score", classify.z_score(F.col("anomaly"), F.col("stddev_temperature")))


def scored_observations(obs: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> DataFrame:
    """Observations (with raw value) and their scores, one row per observation."""
    return score_with_stats(obs, baseline_stats(baseline_moments(obs, first, last))).drop("n", "s", "nv")


def score_anomalies(obs: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> DataFrame:
    """Anomaly rows, one per observation, in the public column layout."""
    return scored_observations(obs, first, last).select(*ANOMALY_COLUMNS)


def packed_baseline(moments: DataFrame) -> DataFrame:
    """One row per (station_id, month, element): ``days``, the statistics of days 1 to 31, NULL where there are none.

    These are the mean, the deviation and the readings at which the anomaly classes begin.
    """
    stats = F.struct("avg_temperature", "stddev_temperature", "limits")
    entries = classify.with_class_limits(baseline_stats(moments))
    by_day = F.map_from_entries(F.collect_list(F.struct("day", stats.alias("stats"))))
    every_day = F.sequence(F.lit(1), F.lit(DAYS_PER_LINE))
    # Out of a one-element array the map is built once for all days, and not again for each.
    days = F.transform(F.array(by_day), lambda known: F.transform(every_day, lambda day: known[day]))[0]
    return entries.groupBy("station_id", "month", "element").agg(days.alias("days"))


def scored_lines(
    lines: DataFrame,
    baseline: DataFrame | None = None,
    value_col: str = "value",
    keep: Sequence[str] = (),
    drop_flagged: bool = False,
    first: int = BASELINE_FIRST_YEAR,
    last: int = BASELINE_LAST_YEAR,
) -> DataFrame:
    """Score every observation of raw station lines, one row per observation.

    A line meets the 31 baseline entries of its station, month and element
    before its days are exploded, so lines are shuffled and days never are.
    ``baseline`` is a packed baseline; without one it is built from ``lines``.
    Columns: ``keep``, those of observations, ``value`` and the anomaly columns.
    """
    line = F.col(value_col)
    if baseline is None:
        # Only temperatures are scored, so no others need a baseline.
        used = decode.observation_values(lines.where(_is_temperature(fw.element(line))), value_col, drop_flagged)
        baseline = packed_baseline(baseline_moments(used, first, last))
    keyed = lines.select(
        *keep,
        line.alias("_text"),
        fw.station_id(line).alias("station_id"),
        fw.month(line).alias("month"),
        fw.element(line).alias("element"),
    ).where(F.col("element").isin(*OBSERVED_ELEMENTS))
    met = keyed.join(baseline, ["station_id", "month", "element"], "left").select(*keep, "_text", "days")
    days = decode.explode_days(met, "_text", OBSERVED_ELEMENTS, keep=(*keep, "days"), drop_flagged=drop_flagged)
    days = days.withColumn("_stats", F.get("days", F.col("day") - 1)).drop("days")
    stats = [F.col(f"_stats.{c}") for c in ("avg_temperature", "stddev_temperature")]
    scores = with_scores(decode.with_measures(days).select("*", *stats))
    kind = classify.class_within(F.col("value"), F.col("_stats.limits"))
    return scores.withColumn("anomaly_type", kind).drop("_stats")


def value_histogram(obs: DataFrame) -> DataFrame:
    """Count observations per (baseline key, year, value) as ``cnt``."""
    return obs.groupBy(*BASELINE_KEYS, "year", "value").agg(F.count("*").alias("cnt"))


def histogram_moments(hist: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR) -> DataFrame:
    """Baseline moments from a value histogram, weighted by ``cnt``.

    The period is applied inside the sums rather than as a filter, so this
    branch reads the histogram exactly as the scoring join does and Spark
    reuses the histogram's shuffle for both instead of computing it twice.
    """
    use = in_period(F.col("year"), first, last)
    c = F.when(use, F.col("cnt"))
    v = F.col("value").cast("long")
    moments = hist.groupBy(*BASELINE_KEYS).agg(F.sum(c).alias("n"), F.sum(c * v).alias("s"), F.sum(c * v * v).alias("q"))
    return moments.where(F.col("n").isNotNull())


def classified_histogram(
    hist: DataFrame, first: int = BASELINE_FIRST_YEAR, last: int = BASELINE_LAST_YEAR
) -> DataFrame:
    """Classify each (key, year, value) histogram row against the baseline of its key.

    Adds temperature and the anomaly columns; ``cnt`` says how many readings
    the row stands for. The baseline moments are window sums over the key's
    histogram rows, which are bounded by the distinct readings on record
    however often lines repeat, so the histogram is read once, shuffled once
    by key, and never joined. Rows with a NULL key get no baseline.
    """
    w = Window.partitionBy(*BASELINE_KEYS)
    keyed = F.lit(True)
    for k in BASELINE_KEYS:
        keyed = keyed & F.col(k).isNotNull()
    c = F.when(keyed & in_period(F.col("year"), first, last), F.col("cnt"))
    v = F.col("value").cast("long")
    rows = hist.withColumns(
        {
            "n": F.sum(c).over(w),
            "s": F.sum(c * v).over(w),
            "q": F.sum(c * v * v).over(w),
            "temperature": F.when(_is_temperature(F.col("element")), F.col("value") / 10.0),
        }
    )
    # The exact spread n q - s^2 once per row, in a projection of its own.
    temp = _is_temperature(F.col("element"))
    rows = rows.withColumn("_v", F.when(temp & (F.col("n") >= 2), classify.spread(F.col("n"), F.col("s"), F.col("q"))))
    n = F.col("n")
    rows = rows.withColumns(
        {
            "avg_temperature": F.when(_is_temperature(F.col("element")), classify.mean_tenths(n, F.col("s"))),
            "stddev_temperature": F.sqrt(F.col("_v").cast("double") / (n.cast("double") * (n - 1).cast("double"))) / 10.0,
        }
    )
    rows = rows.withColumn("anomaly", F.col("temperature") - F.col("avg_temperature"))
    rows = rows.withColumn("z_score", classify.z_score(F.col("anomaly"), F.col("stddev_temperature")))
    nv = n.cast("decimal(38,0)") * F.col("_v")
    return classify.with_anomaly_class(rows, "value", "n", "s", nv, "z_score").drop("n", "s", "q", "_v")


def of_classes(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Scored rows of these anomaly classes.

    The class comes out of a one-element array, so that rows are scored once,
    before the filter, and not again as part of its condition.
    """
    scores = scores.withColumn("anomaly_type", F.explode(F.array("anomaly_type"))).select(*scores.columns)
    return scores.where(F.col("anomaly_type").isin(*classes))


def anomaly_events(scores: DataFrame) -> DataFrame:
    """Scored rows that are heat or cold events of either strength."""
    return of_classes(scores, (*HEAT_CLASSES, *COLD_CLASSES))


def recent_anomalies(scores: DataFrame, since: int = RECENT_SINCE) -> DataFrame:
    """All scored rows from ``since`` on; a NULL year is excluded."""
    return scores.where(F.col("year") >= since)

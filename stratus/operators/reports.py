"""Report tables derived from decade counts and heat/cold comparisons.

The inputs hold one row per decade (per ``by`` group), bounded by the span of
four-digit years, so windows ordered by decade run on tiny partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CLASSES


def with_ratio(hc: DataFrame, digits: int | None = None) -> DataFrame:
    """ratio = heat_events / cold_events, NULL when there are no cold events."""
    ratio = F.when(F.col("cold_events") != 0, F.col("heat_events") / F.col("cold_events"))
    if digits is not None:
        ratio = F.round(ratio, digits)
    return hc.withColumn("ratio", ratio.cast("double"))


def _change_pct(current: Column, previous: Column) -> Column:
    return F.when(previous.isNotNull() & (previous != 0) & current.isNotNull(), (current / previous - 1) * 100)


def with_change(df: DataFrame, col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Percent change of ``col`` from the nearest lower decade of the same ``by`` group."""
    w = Window.partitionBy(*by).orderBy("decade")
    prev = F.lag(F.col(col)).over(w)
    return df.withColumn(out, _change_pct(F.col(col), prev))


def with_dominance(df: DataFrame) -> DataFrame:
    """'heat' when ratio > 1, 'cold' when < 1, 'equal' when 1, NULL for a NULL ratio."""
    r = F.col("ratio")
    return df.withColumn("dominance", F.when(r > 1, "heat").when(r < 1, "cold").when(r == 1, "equal"))


def with_event_shares(df: DataFrame) -> DataFrame:
    """heat_pct and cold_pct: each side as a percentage of all events."""
    total = F.col("heat_events") + F.col("cold_events")
    return df.withColumns(
        {
            "heat_pct": F.when(total != 0, F.col("heat_events") * 100.0 / total),
            "cold_pct": F.when(total != 0, F.col("cold_events") * 100.0 / total),
        }
    )


def trend_summary(hc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Decade, event counts, ratio and the ratio's percent change from the previous decade."""
    df = with_ratio(hc.where(F.col("decade").isNotNull()))
    df = with_change(df, "ratio", "ratio_change_pct", by)
    return df.select(*by, "decade", "heat_events", "cold_events", "ratio", "ratio_change_pct")


def rounded_trend(hc: DataFrame, digits: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Ratio rounded half away from zero, and the change between rounded ratios."""
    df = with_ratio(hc.where(F.col("decade").isNotNull()))
    df = df.withColumn("ratio2", F.round(F.col("ratio"), digits))
    df = with_change(df, "ratio2", "change_pct", by)
    return df.select(*by, "decade", "ratio2", "change_pct")


def report_table(hc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts, ratio, change, dominance and shares per non-NULL decade."""
    df = trend_summary(hc, by)
    df = with_event_shares(with_dominance(df))
    return df.select(
        *by,
        "decade",
        "heat_events",
        "cold_events",
        "ratio",
        "ratio_change_pct",
        "dominance",
        "heat_pct",
        "cold_pct",
    )


def trend_peaks(hc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest event count on either side and largest non-NULL ratio."""
    df = with_ratio(hc)
    return df.groupBy(*by).agg(
        F.max(F.greatest("heat_events", "cold_events")).alias("max_events"),
        F.max("ratio").alias("max_ratio"),
    )


def key_findings(hc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last decade ratios, total change and the last decade's counts."""
    df = with_ratio(hc.where(F.col("decade").isNotNull()))
    first = F.min_by(F.struct("decade", "ratio"), F.col("decade"))
    last = F.max_by(F.struct("decade", "ratio", "heat_events", "cold_events"), F.col("decade"))
    agg = df.groupBy(*by).agg(first.alias("f"), last.alias("l"))
    return agg.select(
        *by,
        F.col("f.decade").alias("first_decade"),
        F.col("f.ratio").alias("first_ratio"),
        F.col("l.decade").alias("last_decade"),
        F.col("l.ratio").alias("last_ratio"),
        _change_pct(F.col("l.ratio"), F.col("f.ratio")).alias("total_change_pct"),
        F.col("l.heat_events").alias("last_heat_events"),
        F.col("l.cold_events").alias("last_cold_events"),
    ).where(F.col("first_decade").isNotNull())


def class_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per decade with a count column for each of the five classes, 0 when absent."""
    pivoted = counts.groupBy(*by, "decade").pivot("anomaly_type", list(CLASSES)).agg(F.sum("count"))
    return pivoted.select(
        *by, "decade", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CLASSES]
    )


def class_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each class's percentage of its decade's readings; a decade's shares sum to 100."""
    w = Window.partitionBy(*by, "decade")
    return counts.withColumn("percentage", F.col("count") * 100.0 / F.sum("count").over(w))


def preview(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """First ``n`` rows in ascending key order, NULLs last, as a run log shows them."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)

"""How deliveries changed what the archive knows: baselines over time and coverage over time.

Both work on compact summaries of deliveries that are stored once, so a later
run reads only the lines of new deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import decade, utc_day
from ..schemas import BASELINE_KEYS, TEMPERATURE_ELEMENTS
from . import decode
from .anomalies import in_period

DELIVERY_KEYS = ["file_name", "landed_at"]
# Registers of a distinct-count sketch, as a power of two: 0.8% standard error in 16 KB.
SKETCH_SIZE = 14


def delivery_moments(lines: DataFrame) -> DataFrame:
    """Per delivery and baseline key: number ``n`` and sum ``s`` of its temperatures in the baseline period.

    Every delivery also has a row without a key and n = 0, so that one without
    such readings is known to replace those before it.
    """
    readings = decode.observation_values(lines, keep=DELIVERY_KEYS).where(
        F.col("element").isin(*TEMPERATURE_ELEMENTS) & in_period(F.col("year"))
    )
    moments = readings.groupBy(*DELIVERY_KEYS, *BASELINE_KEYS).agg(
        F.count("*").alias("n"), F.sum(F.col("value").cast("long")).alias("s")
    )
    marks = lines.select(*DELIVERY_KEYS).distinct().withColumns({"n": F.lit(0).cast("long"), "s": F.lit(0).cast("long")})
    return moments.unionByName(marks, allowMissingColumns=True)


def baseline_revisions(moments: DataFrame) -> DataFrame:
    """Per landing time: how many baseline keys there are, were added, removed and changed, and the greatest shift.

    A delivery adds its moments when it lands and takes them back when the next
    version of its file lands. Running sums per key give the baseline after each
    landing, in exact integers, without building any baseline twice. Moments
    given twice count once.
    """
    moments = moments.distinct()
    landings = moments.where("n = 0").select(*DELIVERY_KEYS).distinct()
    replaced = F.lead("landed_at").over(Window.partitionBy("file_name").orderBy("landed_at"))
    spans = moments.where("n > 0").join(landings.withColumn("replaced_at", replaced), DELIVERY_KEYS)
    gone = spans.where("replaced_at IS NOT NULL").select(*BASELINE_KEYS, F.col("replaced_at").alias("landed_at"), (-F.col("n")).alias("n"), (-F.col("s")).alias("s"))
    steps = spans.select(*BASELINE_KEYS, "landed_at", "n", "s").unionByName(gone)
    steps = steps.groupBy(*BASELINE_KEYS, "landed_at").agg(F.sum("n").alias("dn"), F.sum("s").alias("ds"))
    so_far = Window.partitionBy(*BASELINE_KEYS).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    n, s = F.sum("dn").over(so_far), F.sum("ds").over(so_far)
    states = steps.withColumns({"n": n, "s": s}).withColumns({"n0": F.col("n") - F.col("dn"), "s0": F.col("s") - F.col("ds")})
    n, s, n0, s0 = (F.col(c) for c in ("n", "s", "n0", "s0"))
    both = (n > 0) & (n0 > 0)
    exact = "decimal(38,0)"
    moved = both & (s.cast(exact) * n0.cast(exact) != s0.cast(exact) * n.cast(exact))
    shift = F.when(moved, F.abs(s / F.nullif(n, F.lit(0)) - s0 / F.nullif(n0, F.lit(0))) / 10)
    changes = states.groupBy("landed_at").agg(
        F.count_if((n > 0) & (n0 == 0)).alias("added_keys"),
        F.count_if((n == 0) & (n0 > 0)).alias("removed_keys"),
        F.count_if(moved).alias("changed_keys"),
        F.max(shift).alias("max_shift"),
    )
    counts = ["added_keys", "removed_keys", "changed_keys"]
    log = landings.select("landed_at").distinct().join(changes, "landed_at", "left").fillna(0, counts)
    # One row per landing time, not per key.
    order = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    keys = F.sum(F.col("added_keys") - F.col("removed_keys")).over(order)
    return log.select("landed_at", keys.alias("baseline_keys"), *counts, "max_shift")


def coverage_sketches(lines: DataFrame) -> DataFrame:
    """Per landing month and decade: sketches of the distinct stations and station days in the lines.

    A month in which lines landed also has a row without a decade.
    """
    month = F.trunc(utc_day(F.col("landed_at")), "month").alias("landing_month")
    dated = decode.observation_values(lines.withColumn("landing_month", month), keep=("landing_month",)).where("date IS NOT NULL")
    days = dated.select("landing_month", decade(F.col("year")).alias("decade"), "station_id", "date")
    sketches = days.groupBy("landing_month", "decade").agg(
        F.hll_sketch_agg("station_id", F.lit(SKETCH_SIZE)).alias("stations"),
        F.hll_sketch_agg(F.xxhash64("station_id", "date"), F.lit(SKETCH_SIZE)).alias("station_days"),
    )
    return sketches.unionByName(lines.select(month).distinct(), allowMissingColumns=True)


def coverage_growth(sketches: DataFrame) -> DataFrame:
    """Per landing month and decade: estimated stations and station days covered up to then.

    Sketches merge without the lines behind them, and merging one twice changes
    nothing. The list of months is short: one entry per calendar month.
    """
    months: list[dt.date] = sorted(r[0] for r in sketches.select("landing_month").distinct().collect())
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("landing_month"))
    spread = sketches.where("stations IS NOT NULL").withColumn("landing_month", F.explode(later))
    total = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
    return spread.groupBy("landing_month", "decade").agg(total("stations"), total("station_days"))

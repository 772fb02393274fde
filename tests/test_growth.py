"""What large tables depend on: rows are scored once, and streams keep lines rather than readings."""

from __future__ import annotations

import itertools
import re
from pathlib import Path

from pyspark.sql import functions as F

from stratus.functions import classify
from stratus.functions import fixed_width as fw
from stratus.operators import anomalies, decode, quality
from stratus.plans import climate, common, scoring
from stratus.sources import versions
from stratus.streaming import jobs

from .lines import lines_df, render


def test_clean_lines_are_told_in_one_pass_over_their_fields():
    # The pattern never goes back to a field that it has read, and takes the fields that a decoder takes.
    assert "*+" in quality.CLEAN_SLOTS_PATTERN and "(?>" in quality.CLEAN_SLOTS_PATTERN
    clean = re.compile(quality.CLEAN_SLOTS_PATTERN.replace(r"\z", r"\Z"))
    integer = re.compile(fw.INTEGER_PATTERN.replace(r"\z", r"\Z"))
    for field in map("".join, itertools.product(" 1-+x", repeat=fw.VALUE_WIDTH)):
        assert bool(clean.match("h" * 21 + field + "   " + "    7")) == bool(integer.match(field))


def test_fields_with_odd_characters_hold_no_reading(spark):
    # Deliberately corrupted fields, made up for the test, and an accent before good ones.
    fields = ["\t  12", " 12.5", "   1é", "12\x00  ", "  +12", "-3   ", "    5"]
    days = decode.daily_values(lines_df(spark, [render("XÉST0000001", 1990, 1, "TMAX", fields)])).collect()
    assert [(r.day, r.value) for r in days] == [(5, 12), (6, -3), (7, 5)]


def test_fields_are_read_once_and_only_temperatures_get_a_baseline(spark):
    texts = [render("XTEST000001", 1990 + i, 7, e, [200 + i, 210]) for i in range(3) for e in ("TMAX", "PRCP")]
    scored = anomalies.scored_lines(lines_df(spark, [*texts, texts[0] + "\r"]))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[ :+-]*Filter", line)]
    assert not any("regexp_replace" in line or "try_cast" in line for line in filters)
    assert any("IN (TMAX,TMIN)" in line for line in filters)
    found = sorted((r.element, r.year, r.day, r.value, r.avg_temperature) for r in scored.where("year = 1991").collect())
    assert found == [("PRCP", 1991, 1, 201, None), ("PRCP", 1991, 2, 210, None), ("TMAX", 1991, 1, 201, 20.075), ("TMAX", 1991, 2, 210, 21.0)]


def test_events_are_filtered_after_scoring(spark):
    lines = lines_df(spark, [render("XTEST000001", year, 7, "TMAX", [200 + year % 3]) for year in range(1981, 2011)])
    lines = lines.union(lines_df(spark, [render("XTEST000001", 2015, 7, "TMAX", [400])]))
    events = anomalies.anomaly_events(anomalies.scored_lines(lines).select(*anomalies.ANOMALY_COLUMNS))
    assert events.columns == list(anomalies.ANOMALY_COLUMNS)
    assert [r.anomaly_type for r in events.where("year = 2015").collect()] == ["extreme_heat"]
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[ :+-]*Filter", line)]
    assert not any("stddev_temperature" in line for line in filters)


def test_streamed_counts_keep_lines_and_count_a_repeated_trigger_once(spark, tmp_path):
    lines = lines_df(spark, [render("XTEST000001", 1990 + i, 7, "TMAX", [200 + i, 210]) for i in range(3)])
    lines.write.parquet(str(tmp_path / "station_lines.parquet"))
    state = str(tmp_path / "state")
    for checkpoint in ("first", "again"):  # the second starts anew, with the same number of the trigger
        jobs.decade_count_stream(jobs.stream_lines(spark, str(tmp_path)), state, str(tmp_path / checkpoint))
        assert sum(r["count"] for r in versions.newest(spark, state + "/table").collect()) == 6
    assert not Path(tmp_path, "first", "state").exists()
    assert versions.current(spark, state + "/lines", jobs.BATCH).count() == 3


def test_refreshed_anomalies_keep_a_row_for_each_line(spark, tmp_path):
    lines = lines_df(spark, [render("XTEST000001", 1990 + i, 7, "TMAX", [200 + i, 210]) for i in range(3)])
    jobs.refresh_batch(spark, lines, str(tmp_path))
    assert versions.current(spark, f"{tmp_path}/observations", jobs.FILE).count() == 3
    assert versions.current(spark, f"{tmp_path}/anomalies", jobs.STATION).count() == 6


def exchanges_of_days(df) -> list[str]:
    """Shuffles in the plan of ``df`` that come after the days of lines were exploded."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    exploded = next(i for i, step in enumerate(plan) if "Generate explode" in step)
    return [step for step in plan[:exploded] if "Exchange" in step]


def stored_lines(spark, folder, texts) -> str:
    lines_df(spark, texts).write.parquet(f"{folder}/station_lines.parquet")
    return str(folder)


def crossed_lines() -> list[str]:
    """Minima above the maxima, both a tenth higher each year."""
    return [render("XTEST000001", 1990 + i, 7, e, [v + i, 210]) for i in range(3) for e, v in (("TMAX", 200), ("TMIN", 201))]


def test_crossed_temperatures_are_found_where_their_lines_are(spark, tmp_path):
    found = climate.tmin_above_tmax(spark, stored_lines(spark, tmp_path, crossed_lines()))
    assert exchanges_of_days(found) == []
    assert sorted((r.date.year, r.max_tmax, r.min_tmin) for r in found.collect()) == [(1990, 20.0, 20.1), (1991, 20.1, 20.2), (1992, 20.2, 20.3)]


def test_more_lines_take_more_tasks(spark):
    lines = lines_df(spark, [render("XTEST000001", 1990, 7, "TMAX", [200])])
    tasks = [common.grouped_values(lines, n, ["station_id", "year"]).rdd.getNumPartitions() for n in (1, 5_000_000, 10_000_000)]
    assert tasks == [spark.sparkContext.defaultParallelism, 100, 200]


def test_indices_are_counted_where_the_lines_of_a_year_are(spark, tmp_path):
    found = climate.climate_indices(spark, stored_lines(spark, tmp_path, crossed_lines()))
    assert exchanges_of_days(found) == []
    assert sorted((r.year, r.tmax_days) for r in found.collect()) == [(1990, 2), (1991, 2), (1992, 2)]


def test_records_are_found_where_the_lines_of_a_month_are(spark, tmp_path):
    found = climate.daily_records_by_decade(spark, stored_lines(spark, tmp_path, crossed_lines()))
    assert len(exchanges_of_days(found)) == 1  # the counts of each decade
    assert [tuple(r) for r in found.collect()] == [(1990, 2, 0, None)]


def test_spells_are_made_of_hot_days_only(spark, tmp_path):
    folder = stored_lines(spark, tmp_path, [render("XTEST000001", 1990, 7, "TMAX", [200])])
    for spells in (scoring.heat_spells, scoring.cold_spells):
        plan = spells(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        kept = next(i for i, step in enumerate(plan) if "Filter anomaly_type" in step)
        assert any("Aggregate [station_id" in step and "date" in step for step in plan[:kept])


def test_readings_are_classed_by_whole_limits_that_equal_the_exact_test(spark):
    # Small even spreads put many readings exactly at one or two deviations.
    keys = [[100 + i % m * step for i in range(n)] for n in (1, 2, 3, 5, 9, 10) for m in (1, 2, 3, 5) for step in (1, 2, 7, 40)]
    keys += [[-v for v in values] for values in keys] + [[0] * 8 + [3, -3], [5] * 4 + [10]]
    moments = [(i, len(v), sum(v), sum(x * x for x in v)) for i, v in enumerate(keys)]
    df = spark.createDataFrame(moments, "key int, n long, s long, q long")
    df = classify.with_class_limits(df.withColumn("nv", classify.tie_scale(*map(F.col, "nsq"))))
    readings = df.withColumn("x", F.explode(F.sequence(F.lit(-320), F.lit(320))))
    got = readings.select("key", "x", classify.class_within(F.col("x"), F.col("limits"))).collect()
    assert len(got) == len(keys) * 641
    for key, x, kind in got:
        _, n, s, q = moments[key]
        d, spread = n * x - s, n * q - s * s
        level = sum(d * d * (n - 1) > k * k * n * spread > 0 for k in (1, 2))
        assert kind == ("normal", "heat" if d > 0 else "cold", "extreme_heat" if d > 0 else "extreme_cold")[level]


def test_single_readings_take_no_decimals(spark):
    texts = [render("XTEST000001", 1990 + i, 7, "TMAX", [200 + i]) for i in range(3)]
    plan = anomalies.scored_lines(lines_df(spark, texts))._jdf.queryExecution().optimizedPlan().toString()
    per_reading = plan[: plan.index("Join")]
    assert "limits" in per_reading and "decimal" not in per_reading

"""Streaming and incremental jobs end equal to their batch forms, also after a restart."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from stratus.plans import climate, decoding, landing, scoring
from stratus.sources import versions
from stratus.streaming import jobs

from .compare import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_streaming_observations_survive_restart(spark, data_root):
    d = str(data_root / "odd")
    first = jobs.streaming_observations(spark, d).count()
    again = jobs.streaming_observations(spark, d)
    assert first == again.count() == decoding.observations(spark, d).count()
    ok, why = same_rows(_rows(again), _rows(decoding.observations(spark, d)))
    assert ok, why


def test_streaming_aggregates_equal_batch(spark, data_root):
    d = str(data_root / "odd")
    ok, why = same_rows(_rows(jobs.streaming_station_months(spark, d)), _rows(climate.station_months(spark, d)))
    assert ok, why
    ok, why = same_rows(_rows(jobs.streaming_decade_counts(spark, d)), _rows(scoring.anomalies_by_decade(spark, d)))
    assert ok, why
    day_counts = jobs.landing_day_line_counts(spark, d)
    lines = spark.read.parquet(f"{d}/station_lines.parquet")
    expected = lines.groupBy(F.to_date("landed_at").alias("landing_day"), "file_name").agg(
        F.count("*").alias("lines"), F.count_distinct("landed_at").alias("deliveries")
    )
    ok, why = same_rows(_rows(day_counts), _rows(expected))
    assert ok, why


def test_upsert_and_incremental_refresh_equal_batch(spark, data_root):
    d = str(data_root / "odd")
    ok, why = same_rows(_rows(jobs.station_file_upsert(spark, d)), _rows(landing.station_file_upsert(spark, d)))
    assert ok, why
    current = landing.station_file_upsert(spark, d)
    from stratus.operators import analyses, anomalies, decode

    expected = analyses.class_counts(
        anomalies.classified_histogram(anomalies.value_histogram(decode.observation_values(current))), weight="cnt"
    )
    got = jobs.incremental_anomaly_refresh(spark, d)
    ok, why = same_rows(_rows(got), _rows(expected))
    assert ok, why
    # Applying everything again leaves the same state.
    ok, why = same_rows(_rows(jobs.incremental_anomaly_refresh(spark, d)), _rows(expected))
    assert ok, why


def test_streams_read_part_files_and_later_arrivals(spark, data_root, tmp_path):
    lines = spark.read.parquet(str(data_root / "odd" / "station_lines.parquet"))
    table = str(tmp_path / "station_lines.parquet")
    lines.where("line_no % 2 = 0").repartition(3).write.parquet(table)
    jobs.streaming_observations(spark, str(tmp_path))
    jobs.streaming_station_months(spark, str(tmp_path))
    lines.where("line_no % 2 = 1").repartition(2).write.mode("append").parquet(table)
    d = str(tmp_path)
    ok, why = same_rows(_rows(jobs.streaming_observations(spark, d)), _rows(decoding.observations(spark, d)))
    assert ok, why
    ok, why = same_rows(_rows(jobs.streaming_station_months(spark, d)), _rows(climate.station_months(spark, d)))
    assert ok, why


def test_stopped_write_changes_nothing_and_replays(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda values: spark.createDataFrame(values, "k string, v int")
    stored = lambda: {(r.k, r.v) for r in versions.current(spark, path, ["k"]).collect()}
    versions.replace(rows([("a", 1), ("b", 2), (None, 3)]), path, ["k"])
    before = versions.current(spark, path, ["k"])
    update = rows([("b", 5), ("b", 7), ("c", 6)])
    # A write that stops leaves part files and no mark of success.
    part = tmp_path / "table" / f"version={10**19}"
    update.write.parquet(str(part))
    Path(part, "_SUCCESS").unlink()
    assert stored() == {("a", 1), ("b", 2), (None, 3)}
    for _ in range(2):
        versions.replace(update, path, ["k"])
        assert stored() == {("a", 1), ("b", 5), ("b", 7), ("c", 6), (None, 3)}
    versions.replace(rows([("a", 9)]), path, ["k"], touched=rows([("a", 0), (None, 0)]))
    assert stored() == {("a", 9), ("b", 5), ("b", 7), ("c", 6)}
    assert {(r.k, r.v) for r in before.collect()} == {("a", 1), ("b", 2), (None, 3)}


def test_late_deliveries_never_replace_newer_ones(spark, tmp_path):
    table = str(tmp_path / "lines")
    rows = lambda *values: spark.createDataFrame(values, "file_name string, landed_at timestamp_ntz, value string")
    day = lambda n: dt.datetime(2024, 1, n)
    jobs.apply_deliveries(rows(("a", day(2), "new"), ("a", day(2), "new"), ("b", day(1), "b1")), table)
    jobs.apply_deliveries(rows(("a", day(1), "old"), ("b", day(2), "b2"), ("b", day(1), "b1")), table)
    assert sorted(r.value for r in versions.current(spark, table, ["file_name"]).collect()) == ["b2", "new", "new"]

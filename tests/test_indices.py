"""Indices, records, seasons, coverage, rain scores, lags and quarantine on small made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import decode, deliveries, indices
from stratus.plans import checks
from stratus.sources import versions
from stratus.streaming import jobs

from .lines import LANDED, lines_df, render

ST = "XTEST000001"


def observed(spark, texts):
    return decode.observation_values(lines_df(spark, texts))


def test_climate_indices(spark):
    texts = [
        render(ST, 2001, 1, "TMAX", [-1, 0, 251, 250]),
        render(ST, 2001, 1, "TMAX", [-1, 5]),  # day 2 is repeated with a higher reading
        render(ST, 2001, 1, "TMIN", [-1, 0, 201, 200]),
        render(ST, 2001, 1, "PRCP", [0, 9, 10, 0, None, 0, 5, 9, 100]),
        render(ST, 2001, 2, "PRCP", [0] * 30),  # 29 and 30 February don't exist
        render(ST, 2002, 1, "TMAX", [10]),
    ]
    rows = {r.year: r.asDict() for r in indices.climate_indices(observed(spark, texts)).collect()}
    assert rows[2001] == {
        "station_id": ST, "year": 2001, "tmax_days": 4, "tmin_days": 4, "prcp_days": 36, "frost_days": 1, "tropical_nights": 1,
        "ice_days": 1, "summer_days": 1, "heavy_rain_days": 1, "wettest_day_mm": 10.0, "longest_dry_spell": 28,
    }
    assert (rows[2002]["tmax_days"], rows[2002]["ice_days"], rows[2002]["prcp_days"]) == (1, 0, 0)
    assert rows[2002]["frost_days"] is rows[2002]["longest_dry_spell"] is rows[2002]["wettest_day_mm"] is None


def test_records_need_an_earlier_year_and_a_better_reading(spark):
    highs = [render(ST, y, 1, "TMAX", [v]) for y, v in ((1985, 100), (1988, 120), (1991, 120), (1995, 121), (1996, 50))]
    lows = [render(ST, y, 1, "TMIN", [v]) for y, v in ((1985, 0), (1992, -5))]
    got = sorted(map(tuple, indices.daily_records(observed(spark, highs + highs + lows)).collect()))
    assert got == [(1980, 1, 0, None), (1990, 1, 1, 1.0)]


def test_baseline_coverage_counts_different_years(spark):
    texts = [render(ST, y, 1, "TMAX", [5, 6 if y > 1981 else None]) for y in range(1981, 1991)]
    texts += [render(ST, 1981, 1, "TMAX", [5])] * 3 + [render(ST, 2020, 1, "TMIN", [1]), render("XTEST000002", 2020, 1, "TMIN", [1])]
    got = {r.station_id: (r["keys"], r.supported_keys) for r in indices.baseline_coverage(observed(spark, texts)).collect()}
    assert got == {ST: (3, 1), "XTEST000002": (1, 0)}


def test_rain_is_compared_exactly_with_the_interpolated_percentile(spark):
    # Wet values 10, 20, 31: position 1.8 gives 28.8 tenths. 9 is no wet day.
    texts = [render(ST, 1990 + i, 6, "PRCP", [v]) for i, v in enumerate((10, 20, 31, 9))]
    texts += [render(ST, 2011, 6, "PRCP", [28]), render(ST, 2012, 6, "PRCP", [29]), render(ST, 2012, 7, "PRCP", [500])]
    scores = indices.precipitation_scores(observed(spark, texts))
    assert {r.p90 for r in scores.collect()} == {2.88}
    got = sorted(map(tuple, indices.heavy_rain_shares(scores).collect()))
    assert got == [(ST, 1990, 4, 1, 0.25), (ST, 2010, 2, 1, 0.5)]


def test_seasons_of_extremes(spark):
    kinds = [(1999, 12, "extreme_heat", 2), (2000, 1, "extreme_cold", 1), (2000, 4, "normal", 5), (2000, 13, "extreme_heat", 1)]
    rows = spark.createDataFrame(kinds, "year int, month int, anomaly_type string, cnt long")
    got = sorted(map(tuple, indices.season_extremes(rows, "cnt").collect()))
    assert got == [(1990, "DJF", 2, 0), (2000, "DJF", 0, 1), (2000, "MAM", 0, 0)]


def test_delivery_lag(spark):
    lines = lines_df(spark, [render(ST, 2024, 4, "TMAX", [5]), render(ST, 2024, 3, "TMAX", [5])]).unionByName(lines_df(spark, ["", "junk"], "b.dly"))
    # Times are taken as UTC whatever zone the session shows them in.
    noon = F.timestamp_micros(F.lit(int(dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC).timestamp()) * 1_000_000))
    got = {r.file_name: (r.latest_month, r.lag_hours) for r in deliveries.delivery_lag(lines.withColumn("landed_at", noon)).collect()}
    assert got == {"XTEST0000001.dly": (dt.date(2024, 4, 1), 12.0), "b.dly": (None, None)}


def test_quarantine_accounts_for_every_line(spark, tmp_path):
    texts = [render(ST, 2000, 1, "TMAX", [5, 6]), render(ST, 2000, 13, "TMAX", [5]), "", render(ST, 2000, 1, "TMIN", [7, "  1O5"])]
    lines_df(spark, texts).write.parquet(str(tmp_path / "station_lines.parquet"))
    for _ in range(2):
        got = {r.outcome: (r.lines, r.files, r.observations) for r in checks.quarantine_load_run(spark, str(tmp_path)).collect()}
        assert got == {"loaded": (1, 1, 2), "bad_month": (1, 1, 1), "empty": (1, 1, 0), "bad_value": (1, 1, 1)}


def test_stored_anomalies_follow_the_latest_files(spark, tmp_path, monkeypatch):
    later = LANDED + dt.timedelta(days=1)
    deliveries_ = [
        lines_df(spark, [render(ST, 1990, 1, "TMAX", [5, 6])], "a.dly"),
        lines_df(spark, [render("XTEST000002", 1990, 1, "TMAX", [7])], "b.dly"),
        lines_df(spark, [render(ST, 1990, 1, "SNOW", [1])], "a.dly", later),  # holds no observation
    ]
    base = str(tmp_path)
    for batch in deliveries_[:2]:
        jobs.refresh_batch(spark, batch, base)
    replace = versions.replace

    def stopping(rows, path, keys, touched=None):
        if path.endswith("/observations"):
            raise InterruptedError
        replace(rows, path, keys, touched)

    with monkeypatch.context() as m:
        m.setattr(versions, "replace", stopping)
        with pytest.raises(InterruptedError):
            jobs.refresh_batch(spark, deliveries_[2], base)
    jobs.refresh_batch(spark, deliveries_[2], base)
    stored = versions.current(spark, base + "/anomalies", ["station_id"])
    assert [(r.station_id, r.temperature) for r in stored.collect()] == [("XTEST000002", 0.7)]
    assert list(map(tuple, jobs.total_counts(spark, base + "/station_counts").collect())) == [(1990, "normal", 1)]

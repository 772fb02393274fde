"""Jobs over one small made-up folder of tables, against values worked out by hand.

Station XTEST000001 reads 0.0 and 2.0 degrees in turn on five January days of
1981-2010: a mean of 1.0 and a deviation of 1.0171, so 2.5 is heat, 3.5 extreme
heat, -0.5 cold and -1.5 extreme cold.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.plans import climate, landing, scoring
from stratus.schemas import STATION_ARCHIVES

from .lines import LANDED, lines_df, render
from .test_archives import _bundle

ST, OLD, NEW = "XTEST000001", "XTEST000002", "XTEST000003"
DEVIATION = (90000 / (30 * 29)) ** 0.5 / 10


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [render(ST, y, 1, e, [20 * (y % 2)] * 5) for y in range(1981, 2011) for e in ("TMAX", "TMIN")]
    texts += [render(ST, y, 1, "PRCP", [10 * (y - 1980)]) for y in (1981, 1982, 1983)]
    texts += [
        render(ST, 2015, 1, "TMAX", [35, 25, 35, 5, 25]),
        render(ST, 2016, 1, "TMIN", [-15, -5, -5, 0, -5]),
        render(ST, 2017, 1, "TMAX", [35, 25], ["X", " "]),
        render(ST, 2021, 1, "TMAX", [0]),
    ]
    texts += [render(OLD, 1961 + i, 7, "TMAX", [10 * i]) for i in range(10)]
    out = tmp_path_factory.mktemp("tables")
    earlier = lines_df(spark, [render(NEW, 2022, 1, "PRCP", [7, 8, 9])], "old.dly", LANDED - dt.timedelta(days=9)).limit(0)
    lines_df(spark, texts).unionByName(earlier).write.parquet(str(out / "station_lines.parquet"))
    good = _bundle([("d/A.dly", (render(NEW, 1995, 3, "TMAX", [1, 2]) + "\n").encode()), ("d/B.dly", b"")])
    bundles = [("b/1", LANDED, len(good), good), ("b/2", LANDED, 40, good[:40])]
    spark.createDataFrame(bundles, STATION_ARCHIVES).write.parquet(str(out / "station_archives.parquet"))
    return str(out)


COUNTS = {
    (1960, "normal"): 9, (1970, "normal"): 1, (1980, "normal"): 93, (1990, "normal"): 100, (2000, "normal"): 100,
    (2010, "normal"): 12, (2010, "heat"): 3, (2010, "extreme_heat"): 3, (2010, "cold"): 3, (2010, "extreme_cold"): 1,
    (2020, "normal"): 1,
}
TABLES = {"anomalies_by_decade": 11, "heat_cold_comparison": 1, "yearly_climate": 3, "recent_anomalies": 1}


def test_flagged_readings_can_be_left_out(spark, folder):
    every = {(r.decade, r.anomaly_type): r["count"] for r in scoring.anomalies_by_decade(spark, folder).collect()}
    assert every == COUNTS
    clean = {(r.decade, r.anomaly_type): r["count"] for r in scoring.clean_flag_decade_counts(spark, folder).collect()}
    assert clean == COUNTS | {(2010, "extreme_heat"): 2}


def test_heat_and_cold_spells(spark, folder):
    day = lambda y, d: dt.date(y, 1, d)
    assert list(map(tuple, scoring.heat_spells(spark, folder).collect())) == [(ST, day(2015, 1), day(2015, 3), 3, 2, 2.5)]
    assert list(map(tuple, scoring.cold_spells(spark, folder).collect())) == [(ST, day(2016, 1), day(2016, 3), 3, 1, -2.5)]


def test_z_quantiles(spark, folder):
    found = {(r.decade, r.element): r for r in scoring.decade_class_z_quantiles(spark, folder).collect()}
    cold = found[2010, "TMIN"]
    assert (cold.n, cold.p01, cold.p50) == (10, pytest.approx(-2.5 / DEVIATION), pytest.approx(-1 / DEVIATION))
    assert found[2000, "TMAX"].p99 == pytest.approx(1 / DEVIATION)
    assert (1960, "TMAX") not in found  # no baseline, no score


def test_station_counts_and_trend(spark, folder):
    counts = {(r.decade, r.element): (r.stations, r.rows) for r in climate.approx_stations_per_decade(spark, folder).collect()}
    assert counts[1980, "TMAX"] == (1, 45) and counts[1960, "TMAX"] == (1, 9) and counts[1980, "PRCP"] == (1, 3)
    trends = {r.station_id: r for r in climate.station_warming_trend(spark, folder).collect()}
    assert (trends[OLD].years, trends[OLD].first_year, trends[OLD].last_year) == (10, 1961, 1970)
    assert trends[OLD].slope_per_decade == pytest.approx(10.0)


def test_corrections_and_current_observations(spark, tmp_path):
    old = [render(ST, 2000, 1, "TMAX", [1, 2, None]), render(ST, 2000, 2, "TMAX", [5]), render(ST, 2000, 3, "TMAX", [5])]
    new = [render(ST, 2000, 1, "TMAX", [1, 3, 4]), render(ST, 2000, 2, "TMAX", [5]), render(ST, 2000, 1, "TMAX", [9, 9, 9])]
    oldest = [render(ST, 2000, 1, "TMAX", [7, 7, 7])]
    parts = [lines_df(spark, t, "a.dly", LANDED + dt.timedelta(days=i)) for i, t in enumerate((oldest, old, new))]
    parts[0].unionByName(parts[1]).unionByName(parts[2]).write.parquet(str(tmp_path / "station_lines.parquet"))
    changed = landing.delivery_corrections(spark, str(tmp_path)).collect()
    assert [(r.month, r.changed_days) for r in changed] == [(1, 2)]
    current = landing.current_observations(spark, str(tmp_path)).collect()
    assert sorted((r.month, r.day, r.temperature) for r in current) == [
        (1, 1, 0.1), (1, 1, 0.9), (1, 2, 0.3), (1, 2, 0.9), (1, 3, 0.4), (1, 3, 0.9), (2, 1, 0.5),
    ]

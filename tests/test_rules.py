"""Decoding and scoring rules on small made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import analyses, anomalies, decode, quality, reports

from .lines import lines_df, render

ST = "XTEST000001"


def _classes(spark, readings):
    """Classes of TMAX readings on 1 January after 2010 against a 100/200/300 baseline."""
    base = [render(ST, y, 1, "TMAX", [v]) for y, v in ((1981, 100), (1982, 200), (1983, 300))]
    later = [render(ST, 2011 + i, 1, "TMAX", [v]) for i, v in enumerate(readings)]
    obs = decode.observation_values(lines_df(spark, base + later))
    rows = anomalies.score_anomalies(obs).where(F.col("year") > 2010).orderBy("year").collect()
    return [(r.anomaly_type, r.z_score) for r in rows]


def test_thresholds_are_strict_and_exact(spark):
    got = _classes(spark, [-1, 0, 99, 100, 300, 301, 400, 401])
    assert [c for c, _ in got] == [
        "extreme_cold", "cold", "cold", "normal", "normal", "heat", "heat", "extreme_heat",
    ]
    assert got[1][1] == pytest.approx(-2.0)
    assert got[6][1] == pytest.approx(2.0)


def test_histogram_route_gives_the_same_classes(spark):
    base = [render(ST, y, 1, "TMAX", [v]) for y, v in ((1981, 100), (1982, 200), (1983, 300))]
    later = [render(ST, 2011 + i, 1, "TMAX", [v]) for i, v in enumerate([-1, 0, 99, 100, 300, 301, 400, 401])]
    obs = decode.observation_values(lines_df(spark, base + later + later))
    by_rows = analyses.class_counts(anomalies.scored_observations(obs))
    by_hist = analyses.class_counts(anomalies.classified_histogram(anomalies.value_histogram(obs)), weight="cnt")
    assert sorted(map(tuple, by_rows.collect())) == sorted(map(tuple, by_hist.collect()))


def test_decode_rules(spark):
    # Made-up lines covering each decoding rule.
    texts = [
        render(ST, 1990, 4, "TMAX", [125, None, -7, "  1O5", "*****", " 12.5", "-  4", "  +15"], qflags=["", "", "X"]),
        render(ST, 1990, 4, "SNOW", [5, 6]),
        render(ST, 1990, 2, "TMIN", [1] * 31),
        render(ST, "19?5", 3, "PRCP", [7]),
        render(ST, 1990, 13, "TMAX", [3]),
        render(ST, 1990, 4, "tmax", [9]),
        render(ST, 1990, 4, "TMAX", [125])[:29],
        "",
    ]
    obs = decode.observations(lines_df(spark, texts)).collect()
    tmax_april = sorted((r.day, r.temperature) for r in obs if r.element == "TMAX" and r.month == 4)
    assert tmax_april == [(1, 12.5), (1, 12.5), (3, -0.7), (8, 1.5)]
    feb = [r for r in obs if r.element == "TMIN"]
    assert len(feb) == 31
    assert sum(r.date is None for r in feb) == 3
    prcp = [r for r in obs if r.element == "PRCP"]
    assert len(prcp) == 1 and prcp[0].year is None and prcp[0].date is None and prcp[0].precipitation == 0.7
    assert [r.date for r in obs if r.month == 13] == [None]
    assert not [r for r in obs if r.element in ("SNOW", "tmax")]


def test_leap_day_is_real_only_in_leap_years(spark):
    texts = [render(ST, y, 2, "TMAX", [None] * 28 + [50]) for y in (1900, 2000, 2023, 2024)]
    obs = decode.observations(lines_df(spark, texts)).collect()
    assert {r.year: r.date for r in obs} == {1900: None, 2000: dt.date(2000, 2, 29), 2023: None, 2024: dt.date(2024, 2, 29)}


def test_parse_records_keeps_sentinels_and_short_lines(spark):
    texts = [render(ST, 1990, 4, "TMAX", [1, None, "abc"]), "XTEST0"]
    recs = decode.parse_records(lines_df(spark, texts)).collect()
    assert recs[0]["values"][:4] == [1, -9999, None, -9999] and len(recs[0]["values"]) == 31
    assert recs[1].station_id == "XTEST0" and recs[1].year is None and recs[1]["values"] == [None] * 31


def test_baseline_period_and_sample_deviation(spark):
    texts = [render(ST, y, 6, "TMAX", [v]) for y, v in ((1980, 999), (1981, 100), (2010, 300), (2011, 999))]
    base = anomalies.build_baseline(decode.observation_values(lines_df(spark, texts))).collect()
    assert len(base) == 1
    assert base[0].avg_temperature == pytest.approx(20.0)
    assert base[0].stddev_temperature == pytest.approx(14.142135623730951)


def test_no_one_value_or_constant_baseline_gives_normal(spark):
    texts = [render(ST, 1990, 1, "TMAX", [100, 100]), render(ST, 1991, 1, "TMAX", [100])]
    texts += [render(ST, 2015, 1, "TMAX", [400, 900]), render(ST, 2015, 1, "PRCP", [5]), render(ST, 2015, 3, "TMIN", [1])]
    scores = anomalies.score_anomalies(decode.observation_values(lines_df(spark, texts))).collect()
    later = [r for r in scores if r.year == 2015]
    assert {r.anomaly_type for r in later} == {"normal"}
    assert all(r.z_score is None for r in later)


def test_correlation_p_value_and_wording(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "avg_tmax double, total_precip double")
    row = analyses.correlation_summary(analyses.temp_precip_corr(df)).first()
    assert row.correlation == pytest.approx(0.6)
    assert row.n_samples == 4
    assert row.p_value == pytest.approx(0.4)
    assert row.interpretation == "Moderate positive correlation between temperature and precipitation"


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0), (1.0, 4.0)], "avg_tmax double, total_precip double")
    row = analyses.correlation_summary(analyses.temp_precip_corr(df)).first()
    assert row.correlation is None and row.p_value is None and row.interpretation is None


def test_report_figures(spark):
    # Ratios 0.75, 1.5 and 1.666...; the rounded report sees 1.67.
    hc = spark.createDataFrame(
        [(1980, 300, 400), (1990, 600, 400), (2000, 500, 300)], "decade int, heat_events bigint, cold_events bigint"
    )
    rep = {r.decade: r for r in reports.report_table(hc).collect()}
    assert rep[1980].dominance == "cold" and rep[1990].dominance == "heat"
    assert rep[1980].heat_pct == pytest.approx(300 / 7)
    assert rep[1980].ratio_change_pct is None
    assert rep[2000].ratio_change_pct == pytest.approx(100 / 9, abs=0.01)
    rounded = {r.decade: r.change_pct for r in reports.rounded_trend(hc).collect()}
    assert rounded[1990] == pytest.approx(100, abs=0.01)
    assert rounded[2000] == pytest.approx(17 / 1.5, abs=0.01)
    kf = reports.key_findings(hc).first()
    assert (kf.first_decade, kf.last_decade, kf.last_heat_events) == (1980, 2000, 500)
    assert kf.total_change_pct == pytest.approx(1100 / 9, abs=0.1)


def test_class_matrix_fills_absent_classes(spark):
    counts = spark.createDataFrame([(1990, "heat", 3), (None, "normal", 2)], "decade int, anomaly_type string, count bigint")
    m = {r.decade: r for r in reports.class_matrix(counts).collect()}
    assert (m[1990].heat, m[1990].cold, m[None].normal) == (3, 0, 2)


def test_malformed_reasons(spark):
    good = render(ST, 1990, 4, "TMAX", [1])
    texts = ["", good[:15], good[:24], good + "x", render(ST, "19?5", 4, "TMAX", [1]), render(ST, 1990, 13, "TMAX", [1]),
             render(ST, 1990, 4, "tmax", [1]), render(ST, 1990, 4, "TMAX", ["1.5"]), good + "\r", good, good[:26]]
    got = [r.reason for r in quality.malformed_lines(lines_df(spark, texts)).orderBy("line_no").collect()]
    assert got == ["empty", "cut", "cut", "long", "bad_year", "bad_month", "bad_element", "bad_value"]


def test_sample_is_repeatable_and_keeps_equal_rows_together(spark):
    texts = [render(ST, 1900 + i % 100, 1 + i % 12, "TMAX", [i % 500]) for i in range(4000)]
    once = lines_df(spark, texts)
    df = once.unionByName(once)
    a = sorted(map(tuple, decode.sample_lines(df).collect()))
    b = sorted(map(tuple, decode.sample_lines(df.repartition(7)).collect()))
    assert a == b
    assert 0.10 < len(a) / df.count() < 0.16
    assert all(a.count(r) == 2 for r in a[:50])

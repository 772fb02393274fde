"""Baseline revisions, coverage growth and streamed heat spells on made-up deliveries, in one run and in several."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from stratus.operators import anomalies, decode
from stratus.plans import landing, scoring
from stratus.sources import versions
from stratus.streaming import jobs

from .compare import same_rows
from .lines import lines_df, render


@pytest.fixture(scope="module")
def deliveries():
    """(file, landing time, {(station, year, month, element): days}): files land again with other and fewer readings."""
    rng, out = random.Random(8), []
    for i in range(14):
        name = rng.choice(["a", "b", "c"])
        records = {
            (f"XTEST00000{name.upper()}", year, month, element): [rng.choice([None, 10, 11, 40]) for _ in range(4)]
            for year in rng.sample(range(1979, 2013), 7) for month in (1, 2) for element in ("TMAX", "PRCP")
        }
        landed = dt.datetime(2024, 1 + i // 3, 3 + i % 3 - (i % 3 == 2), 12)  # two may land at once
        if not any(d[:2] == (name, landed) for d in out):
            out.append((name, landed, {} if i == 9 else records))
    return out


def table(spark, deliveries):
    parts = [lines_df(spark, [render(*k, v) for k, v in records.items()] or [""], f"{name}.dly", landed) for name, landed, records in deliveries]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.coalesce(1)


def plain_revisions(deliveries):
    current, before, out = {}, {}, []
    for landed in sorted({d[1] for d in deliveries}):
        for name, at, records in deliveries:
            if at == landed:
                current[name] = records
        values = defaultdict(list)
        for records in current.values():
            for (station, year, month, element), days in records.items():
                for day, v in enumerate(days, 1):
                    if element == "TMAX" and 1981 <= year <= 2010 and v is not None:
                        values[station, month, day].append(v)
        now = {k: Fraction(sum(v), len(v)) for k, v in values.items()}
        moved = [abs(now[k] - before[k]) for k in now.keys() & before.keys() if now[k] != before[k]]
        out.append((landed, len(now), len(now.keys() - before.keys()), len(before.keys() - now.keys()), len(moved), float(max(moved)) / 10 if moved else None))
        before = now
    return out


@pytest.mark.parametrize("cuts", [[14], [4, 14]])
def test_revisions_and_coverage(spark, tmp_path, deliveries, cuts):
    at = 0
    for cut in cuts:
        if part := deliveries[at:cut]:
            table(spark, part).write.mode("append").parquet(str(tmp_path / "station_lines.parquet"))
        revisions = landing.baseline_revisions(spark, str(tmp_path)).collect()
        coverage = landing.coverage_growth(spark, str(tmp_path)).collect()
        at = cut
    expected = plain_revisions(deliveries)
    assert any(e[3] for e in expected) and any(e[4] for e in expected)
    ok, why = same_rows(list(map(tuple, revisions)), expected)
    assert ok, why

    seen, months, grown = defaultdict(set), sorted({d[1].date().replace(day=1) for d in deliveries}), []
    for month in months:
        for _, landed, records in deliveries:
            if landed.date().replace(day=1) == month:
                for (station, year, m, _), days in records.items():
                    seen[year // 10 * 10] |= {(station, year, m, d) for d, v in enumerate(days) if v is not None}
        grown += [(month, decade, len({s[0] for s in found}), len(found)) for decade, found in seen.items() if found]
    found = {(r.landing_month, r.decade): (r.stations, r.station_days) for r in coverage}
    assert {(m, d) for m, d, *_ in grown} == set(found)
    for month, decade, stations, days in grown:
        assert found[month, decade] == (pytest.approx(stations, rel=0.05), pytest.approx(days, rel=0.05))


def test_streamed_heat_spells_survive_repeats(spark, tmp_path, data_root):
    lines = spark.read.parquet(str(data_root / "odd" / "station_lines.parquet"))
    path = str(tmp_path / "station_lines.parquet")
    lines.write.parquet(path)
    expected = list(map(tuple, scoring.heat_spells(spark, str(tmp_path)).collect()))
    assert expected
    # The same lines arrive twice, the second time in other files.
    jobs.streaming_heat_spells(spark, str(tmp_path))
    lines.repartition(2).write.mode("append").parquet(path)
    found = jobs.streaming_heat_spells(spark, str(tmp_path))
    ok, why = same_rows(list(map(tuple, found.collect())), expected)
    assert ok, why


def test_late_days_join_heat_spells(spark, tmp_path):
    station = "XTEST000001"
    years = [render(station, y, 1, "TMAX", [20 * (y % 2)] * 9) for y in range(1981, 2011)]
    hot = lambda days: render(station, 2020, 1, "TMAX", [40 if d in days else None for d in range(1, 10)])
    baseline = anomalies.packed_baseline(anomalies.baseline_moments(decode.observation_values(lines_df(spark, years))))
    path, found = str(tmp_path / "station_lines.parquet"), []
    for days in ({1, 2, 3, 5}, {6, 7}, {4}):
        lines_df(spark, [hot(days)]).write.mode("append").parquet(path)
        jobs.heat_spell_stream(jobs.stream_lines(spark, str(tmp_path)), baseline, str(tmp_path / "state"), str(tmp_path / "progress"))
        spells = versions.current(spark, str(tmp_path / "state" / "spells"), ["station_id"])
        found.append(sorted((r.start_date.day, r.days) for r in spells.collect()))
    assert found == [[(1, 3)], [(1, 3), (5, 3)], [(1, 7)]]

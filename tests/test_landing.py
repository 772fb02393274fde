"""Landing zones, bundles read by path, station folders, packed scoring and break points on made-up input."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import random
import statistics
import tarfile
import tracemalloc

import pytest

from stratus.operators import anomalies, decode, indices
from stratus.sources import archives, landing

from .compare import same_rows
from .lines import lines_df, render
from .test_archives import _bundle

ST = "XTEST000001"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


# Made-up bundles: path, landing time, members. The third one is cut short.
BUNDLES = [
    ("b/1", day(1), [("d/A.dly", b"one"), ("d/B.dly", b"two"), ("d/x/A.dly", b"three!"), ("d/n.txt", b"")]),
    ("b/2", day(2), [("d/B.dly", b"two"), ("d/A.dly", b"four"), ("d/C.dly", b"")]),
    ("b/3", day(3), [("d/A.dly", b"never")]),
    ("b/0", day(4), [("d/notes.txt", b"nothing")]),
    ("b/5", day(5), [("d/C.dly", b"five"), ("d/C.DLY", b"other")]),
]
LOG = [
    ("b/1", True, 2, 0, 0, 2, 9),
    ("b/2", True, 1, 1, 1, 3, 7),
    ("b/3", False, 0, 0, 0, 3, 7),
    ("b/0", True, 0, 0, 0, 3, 7),
    ("b/5", True, 0, 1, 0, 3, 11),
]


def content(path, members):
    raw = _bundle(members)
    return raw[: len(raw) // 2] if path == "b/3" else raw


def bundles(spark, rows):
    return spark.createDataFrame(
        [(p, t, content(p, m)) for p, t, m in rows], "path string, modification_time timestamp, content binary"
    )


@pytest.mark.parametrize("parts", [[5], [2, 3], [1, 1, 1, 1, 1]])
def test_landing_in_one_or_several_runs(spark, tmp_path, parts):
    folder, at = str(tmp_path), 0
    for n in parts:
        landing.land(bundles(spark, BUNDLES[max(0, at - 1) : at + n]), folder)  # the last bundle comes again
        at += n
    assert sorted(map(tuple, landing.landing_log(spark, folder).collect())) == sorted(LOG)
    landed = {r.key: (r.archive, r.member_name, bytes(r.content)) for r in landing.landed_files(spark, folder).collect()}
    assert landed == {
        "station_files/A.dly": ("b/2", "d/A.dly", b"four"),
        "station_files/B.dly": ("b/2", "d/B.dly", b"two"),
        "station_files/C.dly": ("b/5", "d/C.dly", b"five"),
    }
    assert [r.path for r in landing.rejected_bundles(spark, folder).collect()] == ["b/3"]


def test_bundles_read_by_path(spark, tmp_path):
    rows = []
    for i, (path, landed, members) in enumerate(BUNDLES):
        (tmp_path / f"{i}.tar.gz").write_bytes(content(path, members))
        rows.append((f"file://{tmp_path}/{i}.tar.gz", path, landed))
    listing = spark.createDataFrame(rows, "location string, path string, modification_time timestamp")
    landing.land(listing, str(tmp_path / "zone"))
    assert sorted(map(tuple, landing.landing_log(spark, str(tmp_path / "zone")).collect())) == sorted(LOG)


class Repeated(io.RawIOBase):
    """A made-up tar of ``n`` equal members that is never in memory as a whole."""

    def __init__(self, n: int, size: int):
        info = tarfile.TarInfo("d/A.dly")
        info.size = size
        member = info.tobuf() + b"x" * size
        # Gzip members may follow one another, so the compressed member can repeat.
        self.parts = iter([gzip.compress(member)] * n + [gzip.compress(bytes(1024))])
        self.left = b""

    def read(self, n: int = -1) -> bytes:
        self.left = self.left or next(self.parts, b"")
        out, self.left = self.left[:n], self.left[n:]
        return out


def test_memory_does_not_grow_with_the_bundle():
    size, n = 1 << 20, 300
    tracemalloc.start()
    total = sum(len(body) for _, _, body in archives.iter_members(Repeated(n, size)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == n * size
    assert peak < 16 * size


def test_scoring_lines_equals_scoring_days(spark, data_root):
    lines = spark.read.parquet(str(data_root / "odd" / "station_lines.parquet"))
    by_days = anomalies.scored_observations(decode.observation_values(lines))
    by_lines = anomalies.scored_lines(lines).select(*by_days.columns)
    ok, why = same_rows(list(map(tuple, by_lines.collect())), list(map(tuple, by_days.collect())))
    assert ok, why


def plain_break(series: dict[int, float]) -> tuple:
    years, values = zip(*sorted(series.items()), strict=True)
    if max(values) - min(values) <= 1e-9:
        return len(values), None, None, None
    mean, deviation = statistics.fmean(values), statistics.stdev(values)
    z = [(v - mean) / deviation for v in values]
    t = [k * statistics.fmean(z[:k]) ** 2 + (len(z) - k) * statistics.fmean(z[k:]) ** 2 for k in range(1, len(z))]
    k = next(i for i, v in enumerate(t, 1) if v >= max(t) * (1 - 1e-9))
    return len(values), max(t), years[k - 1], statistics.fmean(values[k:]) - statistics.fmean(values[:k])


def test_break_points_equal_a_plain_calculation(spark):
    rng = random.Random(4)
    stations = {f"s{i}": {1950 + 3 * k: rng.gauss(k > 6 + i, 0.3) for k in range(10 + i)} for i in range(8)}
    stations["constant"] = dict.fromkeys(range(1990, 2003), 0.7)
    stations["tied"] = {1990 + k: (1.0 if k in (0, 11) else 0.0) for k in range(12)}  # equal steps at both ends
    stations["short"] = {1990 + k: float(k) for k in range(9)}
    rows = [(s, y, v) for s, series in stations.items() for y, v in series.items()]
    found = indices.breakpoints(spark.createDataFrame(rows, "station_id string, year int, annual double")).collect()
    expected = [(s, *plain_break(series)) for s, series in stations.items() if len(series) >= 10]
    ok, why = same_rows(list(map(tuple, found)), expected)
    assert ok, why
    assert next(r.break_year for r in found if r.station_id == "tied") == 1990


def test_annual_anomalies_leave_out_readings_without_one(spark):
    texts = [render(ST, y, 1, "TMAX", [10 * (y - 1990)]) for y in (1989, 1990, 1991)] + [render(ST, 2020, 2, "TMAX", [5])]
    scored = anomalies.scored_lines(lines_df(spark, texts))
    assert {r.year: round(r.annual, 9) for r in indices.annual_anomalies(scored).collect()} == {1989: -1.0, 1990: 0.0, 1991: 1.0}

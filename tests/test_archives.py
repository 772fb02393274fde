"""Bundle unpacking, rejection, landing and line splitting on made-up archives."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import tarfile

from stratus.schemas import STATION_ARCHIVES
from stratus.sources import archives

from .lines import render


def _bundle(members) -> bytes:
    """A gzip tar holding ``members``: (name, bytes) files, ('dir', name) and ('link', name)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for m in members:
            if m[0] == "dir":
                info = tarfile.TarInfo(m[1])
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif m[0] == "link":
                info = tarfile.TarInfo(m[1])
                info.type = tarfile.SYMTYPE
                info.linkname = "daily_all/A.dly"
                tar.addfile(info)
            else:
                info = tarfile.TarInfo(m[0])
                info.size = len(m[1])
                tar.addfile(info, io.BytesIO(m[1]))
    return buf.getvalue()


LINE = render("XTEST000001", 1990, 4, "TMAX", [1]).encode()
# Made-up bundle contents: CRLF and bare line ends, an empty file, repeated base names.
FIRST = [
    ("dir", "daily_all"),
    ("daily_all/A.dly", LINE + b"\r\n" + LINE + b"\r\n"),
    ("daily_all/B.dly", LINE + b"\n" + LINE),
    ("daily_all/notes.txt", b"hello"),
    ("daily_all/E.dly", b""),
    ("dir", "daily_all/sub"),
    ("daily_all/sub/A.dly", LINE),
    ("daily_all/sub/C.DLY", LINE),
    ("link", "daily_all/.dly"),
]
SECOND = [("daily_all/B.dly", LINE + b"\n\n")]


def _table(spark):
    good1 = _bundle(FIRST)
    good2 = _bundle(SECOND)
    truncated = good1[: len(good1) // 2]
    garbage = good2 + b"junk"
    raw = bytearray(gzip.decompress(good2))
    raw[100] ^= 0xFF  # corrupt the first header's name field: bad checksum
    bad_header = gzip.compress(bytes(raw))
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("b/1.tar.gz", t0, len(good1), good1),
        ("b/2.tar.gz", t0 + dt.timedelta(days=1), len(good2), good2),
        ("b/3.tar.gz", t0, len(truncated), truncated),
        ("b/4.tar.gz", t0, len(garbage), garbage),
        ("b/5.tar.gz", t0, len(bad_header), bad_header),
    ]
    return spark.createDataFrame(rows, STATION_ARCHIVES)


def test_valid_and_rejected_bundles(spark):
    df = _table(spark)
    rejected = sorted(r.path for r in archives.rejected_archives(df).collect())
    assert rejected == ["b/3.tar.gz", "b/4.tar.gz", "b/5.tar.gz"]


def test_members_selection_and_landing(spark):
    df = _table(spark)
    members = archives.extract_archives(df)
    got = sorted((r.archive, r.member_index, r.name, r.size) for r in members.collect())
    assert [g[2] for g in got if g[0] == "b/1.tar.gz"] == [
        "daily_all/A.dly", "daily_all/B.dly", "daily_all/notes.txt", "daily_all/E.dly",
        "daily_all/sub/A.dly", "daily_all/sub/C.DLY",
    ]
    assert [g[1] for g in got if g[0] == "b/1.tar.gz"] == [1, 2, 3, 4, 6, 7]
    selected = archives.select_members(members)
    assert sorted(r.key for r in selected.collect()) == sorted(
        ["station_files/A.dly", "station_files/B.dly", "station_files/E.dly", "station_files/A.dly", "station_files/B.dly"]
    )
    landed = {r.key: r for r in archives.land_members(selected, df).collect()}
    assert landed["station_files/A.dly"].member_index == 6
    assert landed["station_files/B.dly"].archive == "b/2.tar.gz"
    assert landed["station_files/E.dly"].size == 0
    lines = sorted((r.file_name, r.line_no, r.value) for r in archives.landed_lines(archives.land_members(selected, df)).collect())
    text = LINE.decode()
    assert lines == [("A.dly", 1, text), ("B.dly", 1, text), ("B.dly", 2, "")]
    audit = archives.ingest_audit(archives.land_members(selected, df), archives.rejected_archives(df)).first()
    assert (audit.landed_files, audit.empty_files, audit.rejected_archives) == (3, 1, 3)


def test_check_archive_reasons():
    good = _bundle(FIRST)
    assert archives.check_archive(good) is None
    assert archives.check_archive(good[:-10]) is not None
    assert archives.check_archive(good + b"\x00\x00") is not None

"""Builders of made-up station lines and tables for tests."""

from __future__ import annotations

import datetime as dt

from stratus.schemas import STATION_LINES

LANDED = dt.datetime(2024, 5, 1, 12, 0, 0)


def slot(value, mflag: str = " ", qflag: str = " ", sflag: str = " ") -> str:
    text = value if isinstance(value, str) else f"{-9999 if value is None else value:>5d}"
    return f"{text:>5}"[:5] + mflag + qflag + sflag


def render(station: str, year, month, element: str, values, qflags=None) -> str:
    """One 269-character line; ``values`` lists day values (None is -9999), padded to 31 days."""
    vals = list(values) + [None] * (31 - len(values))
    flags = list(qflags or []) + [" "] * (31 - len(qflags or []))
    head = f"{station:<11}"[:11] + (year if isinstance(year, str) else f"{year:04d}")
    head += month if isinstance(month, str) else f"{month:02d}"
    return head + f"{element:<4}" + "".join(slot(v, qflag=q or " ") for v, q in zip(vals, flags))


def lines_df(spark, texts, file_name: str = "XTEST0000001.dly", landed_at=LANDED):
    rows = [(file_name, landed_at, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, STATION_LINES)

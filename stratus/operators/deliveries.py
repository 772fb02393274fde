"""Station-file deliveries and the landing listing.

A delivery is the set of station-line rows sharing (file_name, landed_at). The
per-file and per-delivery summaries are aggregated first (one row per file or
delivery), so the few joins here attach small summaries to the lines and never
pair lines with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fixed_width as fw
from . import decode

LISTING_PREFIX = "landed/daily/"
STATION_FILE_PATTERN = r"^landed/daily/[^/]+\.dly\z"


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file_name with its greatest landed_at."""
    return lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, unchanged, repeats kept.

    The latest-delivery table has one row per file, so every task gets it whole
    and lines stay where they are read. Joining it back keeps rows of the latest
    delivery (all tied deliveries when several share it).
    """
    return lines.join(F.broadcast(latest_deliveries(lines)), on=["file_name", "landed_at"], how="left_semi")


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery: lines, first and last decoded year, and whether a later one exists."""
    per = lines.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("lines"),
        F.min(fw.year(F.col("value"))).alias("first_year"),
        F.max(fw.year(F.col("value"))).alias("last_year"),
    )
    # Deliveries of one file are few, so this window's partitions are small.
    latest = F.max("landed_at").over(Window.partitionBy("file_name"))
    return per.withColumn("superseded", F.col("landed_at") < latest)


def _ranked_deliveries(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("file_name", "landed_at").agg(F.count("*").alias("_lines"))
    w = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    return per.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2).drop("_lines")


def delivery_corrections(lines: DataFrame) -> DataFrame:
    """Records whose day values changed between a file's latest and previous delivery.

    A record is (station_id, year, month, element), all decoded; on each side
    it is the copy with the lowest line_no. changed_days counts the positions
    where the 31 values differ, NULL equal to NULL.
    """
    ranked = _ranked_deliveries(lines)
    two = ranked.groupBy("file_name").agg(F.count("*").alias("_k")).where(F.col("_k") == 2)
    sides = ranked.join(two.select("file_name"), "file_name")
    picked = lines.join(sides, ["file_name", "landed_at"])
    recs = picked.select(
        "file_name",
        "_rank",
        "line_no",
        fw.station_id(F.col("value")).alias("station_id"),
        fw.year(F.col("value")).alias("year"),
        fw.month(F.col("value")).alias("month"),
        fw.element(F.col("value")).alias("element"),
        fw.day_values(F.col("value")).alias("values"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    keys = ["file_name", "station_id", "year", "month", "element"]
    first_copy = recs.groupBy(*keys, "_rank").agg(F.min_by("values", "line_no").alias("values"))
    latest = first_copy.where(F.col("_rank") == 1).select(*keys, F.col("values").alias("new"))
    previous = first_copy.where(F.col("_rank") == 2).select(*keys, F.col("values").alias("old"))
    diff = F.expr("aggregate(zip_with(new, old, (a, b) -> IF(a <=> b, 0, 1)), 0, (acc, x) -> acc + x)")
    return (
        latest.join(previous, keys)
        .select(*keys, diff.cast("int").alias("changed_days"))
        .where(F.col("changed_days") > 0)
    )


def _listing_keys(listing: DataFrame) -> DataFrame:
    """Per listed key: rows, distinct rows, station-file flag, any empty row, latest size.

    The latest size is the size of the row with the greatest last_modified,
    the greatest size on ties.
    """
    distinct_rows = listing.groupBy(*listing.columns).agg(F.count("*").alias("c"))
    latest = F.max_by(F.col("size"), F.struct("last_modified", "size"))
    return distinct_rows.groupBy("key").agg(
        F.sum("c").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.max((F.col("size") == 0).cast("int")).alias("has_empty"),
        latest.alias("latest_size"),
    ).withColumn("is_station", F.col("key").rlike(STATION_FILE_PATTERN))


def listing_audit(listing: DataFrame) -> DataFrame:
    """One row: listed rows, station files, empty ones, their bytes, other keys, repeated rows."""
    st = F.col("is_station")
    return _listing_keys(listing).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("listed_rows"),
        F.count_if(st).cast("long").alias("station_files"),
        F.coalesce(F.sum(F.when(st, F.col("has_empty"))), F.lit(0)).cast("long").alias("empty_station_files"),
        F.coalesce(F.sum(F.when(st, F.col("latest_size"))), F.lit(0)).cast("long").alias("station_bytes"),
        F.count_if(~st).cast("long").alias("other_keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("repeated_rows"),
    )


def listing_reconciliation(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Full match of listed station files against the file names whose lines were read."""
    listed = _listing_keys(listing).where(F.col("is_station")).select(
        F.substring(F.col("key"), len(LISTING_PREFIX) + 1, 1 << 20).alias("file_name"),
        F.col("latest_size").alias("listed_size"),
    )
    read = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.max("landed_at").alias("latest_landed")
    )
    both = listed.withColumn("_l", F.lit(True)).join(read.withColumn("_r", F.lit(True)), "file_name", "full")
    return both.select(
        "file_name",
        F.coalesce(F.col("_l"), F.lit(False)).alias("in_listing"),
        F.coalesce(F.col("_r"), F.lit(False)).alias("in_lines"),
        "listed_size",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "latest_landed",
    )


def delivery_lag(lines: DataFrame) -> DataFrame:
    """Per delivery: its latest month with an observation, and hours from that month's end (UTC) to the landing.

    Both are NULL for a delivery without observations; the lag is negative when
    the file landed before the month was over.
    """
    keys = ["file_name", "landed_at"]
    months = decode.observation_values(lines, keep=keys).select(*keys, F.trunc("date", "month").alias("month"))
    every = lines.select(*keys, F.lit(None).cast("date").alias("month"))
    latest = every.unionByName(months).groupBy(*keys).agg(F.max("month").alias("latest_month"))
    end = F.unix_date(F.add_months("latest_month", 1)).cast("long") * 86_400_000_000
    return latest.withColumn("lag_hours", (F.unix_micros("landed_at") - end) / 3_600_000_000.0)

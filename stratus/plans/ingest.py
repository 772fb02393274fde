"""Jobs that unpack station bundles and land their station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import archives, landing, tables
from . import common


def bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "station_archives")


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every regular file inside each valid bundle, with its bytes."""
    return archives.extract_archives(bundles(spark, tables_dir))


def rejected_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundles that are truncated or otherwise not valid archives."""
    return archives.rejected_archives(bundles(spark, tables_dir))


def select_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files among bundle members, with their landing keys."""
    selected = archives.select_members(archive_extract(spark, tables_dir))
    return selected.select("archive", "member_index", "name", "key")


def landing_zone(spark: SparkSession, tables_dir: str) -> str:
    """The landing zone of these tables, with all their bundles landed.

    Bundles that landed in an earlier run are not unpacked again.
    """
    folder = common.result_path(spark, tables_dir, "landing")
    landing.land(bundles(spark, tables_dir), folder)
    return folder


def land_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One station file per landing key; the member that comes last wins."""
    landed = landing.landed_files(spark, landing_zone(spark, tables_dir))
    return landed.select("key", "archive", "member_index", "size", "content")


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack bundles, land one station file per key, record rejects; the landed files."""
    return landing.landed_files(spark, landing_zone(spark, tables_dir)).select(
        "key", F.col("archive").alias("source_path"), "member_name", "size", "content"
    )


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files, empty ones, total bytes and rejected bundles."""
    folder = landing_zone(spark, tables_dir)
    return archives.ingest_audit(landing.landed_files(spark, folder), landing.rejected_bundles(spark, folder))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed station files read back as numbered text lines."""
    return archives.landed_lines(landing.landed_files(spark, landing_zone(spark, tables_dir)))


def bundle_landing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each bundle added, changed and left alone when it landed."""
    return landing.landing_log(spark, landing_zone(spark, tables_dir))


def bundle_folder_ingest(listing: DataFrame, folder: str) -> DataFrame:
    """Land the bundle files that ``listing`` names and return the landed files with their checksums.

    ``listing`` has ``location`` (a path or URI that workers can open), ``path``
    (the name to record) and ``modification_time``.
    """
    landing.land(listing, folder)
    return landing.landed_files(listing.sparkSession, folder).select(
        "key", F.col("archive").alias("source_path"), "member_name", "size", "sha256"
    )

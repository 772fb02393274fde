"""Streaming and incremental jobs over arriving station lines and deliveries.

The line table is read with Structured Streaming's file source, so new files
in the landing folder are picked up by later triggers. Progress lives in a
checkpoint folder under the shared work folder; each sink is either the
exactly-once file sink or a new version of a table that carries full values for
the keys it replaces, so a stop and restart neither loses nor doubles rows.

A stream reads each file name once. To take in a file that was rewritten in
place, remove the job's folder under the work folder, or pass another one to
the function that the job calls.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fixed_width as fw
from ..functions.calendar import utc_day
from ..operators import analyses, anomalies, decode, spells
from ..schemas import OBSERVED_ELEMENTS, STATION_LINES
from ..session import work_path
from ..sources import tables, versions


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{job}-{tag}")


def stream_lines(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Station lines as a stream: the table may be one file or a folder that part files arrive in."""
    reader = spark.readStream.schema(STATION_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a glob the path may name a single file, which the source refuses otherwise.
    return reader.parquet(tables.table_path(tables_dir, "[s]tation_lines"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def decode_stream(lines: DataFrame, output_dir: str, checkpoint: str) -> None:
    """Append decoded observations of arriving lines to a Parquet table, exactly once."""
    obs = decode.observations(lines)
    _run(obs.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint)


def streaming_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations decoded from the line stream; the table the stream appended to."""
    base = _job_dir(spark, "observations", tables_dir)
    decode_stream(stream_lines(spark, tables_dir), base + "/table", base + "/checkpoint")
    return spark.read.schema(decode.observations(spark.createDataFrame([], STATION_LINES)).schema).parquet(
        base + "/table"
    )


def landing_day_counts(lines: DataFrame, output_dir: str, checkpoint: str) -> None:
    """Keep per (landing day, file) line and delivery counts up to date.

    The stream keeps one state row per delivery (landing day, file, landed_at),
    so late rows of any delivery update its count. Each trigger emits the
    complete state, whose summary is the newest version of the table.
    """
    per_delivery = lines.groupBy(
        utc_day(F.col("landed_at")).alias("landing_day"), "file_name", "landed_at"
    ).agg(F.count("*").alias("n"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        out = batch.groupBy("landing_day", "file_name").agg(
            F.sum("n").cast("long").alias("lines"), F.count("*").cast("long").alias("deliveries")
        )
        versions.write(out, output_dir)

    _run(per_delivery.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def landing_day_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed line and delivery counts per landing day and file."""
    base = _job_dir(spark, "landing_day", tables_dir)
    landing_day_counts(stream_lines(spark, tables_dir), base + "/table", base + "/checkpoint")
    return versions.newest(spark, base + "/table")


MONTH_KEYS = ["station_id", "year", "month"]


def station_month_stream(lines: DataFrame, output_dir: str, checkpoint: str) -> None:
    """Upsert changed station-months while lines stream in.

    The stream's state holds per-month sums and counts of the raw tenths; each
    trigger emits the months it changed with their full totals, which replace
    those months in the output table.
    """
    obs = decode.observation_values(lines)
    tmax = F.when(F.col("element") == "TMAX", F.col("value").cast("long"))
    prcp = F.when(F.col("element") == "PRCP", F.col("value").cast("long"))
    sums = obs.groupBy(*MONTH_KEYS).agg(
        F.sum(tmax).alias("tmax_sum"),
        F.count(tmax).alias("tmax_n"),
        F.sum(prcp).alias("prcp_sum"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *MONTH_KEYS,
            F.when(F.col("tmax_n") > 0, F.col("tmax_sum") / (F.col("tmax_n") * 10.0)).alias("avg_tmax"),
            (F.col("prcp_sum") / 10.0).alias("total_precip"),
        )
        versions.replace(rows, output_dir, MONTH_KEYS)

    _run(sums.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def streaming_station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-month aggregates kept up to date from the line stream."""
    base = _job_dir(spark, "station_months", tables_dir)
    station_month_stream(stream_lines(spark, tables_dir), base + "/table", base + "/checkpoint")
    return versions.current(spark, base + "/table", MONTH_KEYS)


STATION = ["station_id"]
BATCH = ["batch"]


def decade_count_stream(lines: DataFrame, state_dir: str, checkpoint: str) -> None:
    """Keep decade-by-class counts current as lines arrive.

    Each trigger stores its lines under its number, so that one which runs again
    after a stop replaces them. It scores all lines so far of the stations they
    belong to, replaces these stations' class counts, and publishes the sum over
    all stations.
    """
    lines_dir, parts_dir, out_dir = state_dir + "/lines", state_dir + "/station_counts", state_dir + "/table"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions.replace(observed_lines(batch).withColumn("batch", F.lit(batch_id)), lines_dir, BATCH)
        stored = versions.newest(spark, lines_dir)
        touched = versions.write(stored.select(*STATION).distinct(), state_dir + "/touched")
        rows = of_stations(versions.current(spark, lines_dir, BATCH, few=True), touched)
        counts = analyses.class_counts(anomalies.scored_lines(rows), by=STATION)
        versions.replace(counts, parts_dir, STATION, touched)
        versions.write(total_counts(spark, parts_dir), out_dir)

    _run(lines.writeStream.foreachBatch(refresh), checkpoint)


def observed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The text of the lines that observations come from, and the station of each."""
    line = F.col("value")
    observed = lines.where(fw.element(line).isin(*OBSERVED_ELEMENTS))
    return observed.select(*keep, fw.station_id(line).alias("station_id"), "value")


def of_stations(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """The rows of these stations, whose list every task gets."""
    return rows.join(F.broadcast(stations), STATION, "left_semi")


def total_counts(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Decade and class counts over all stations, from the counts of each."""
    parts = versions.current(spark, parts_dir, STATION, few=True)
    return parts.groupBy("decade", "anomaly_type").agg(F.sum("count").cast("long").alias("count"))


def streaming_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade-by-class counts maintained from the line stream."""
    base = _job_dir(spark, "decade_counts", tables_dir)
    decade_count_stream(stream_lines(spark, tables_dir), base, base + "/checkpoint")
    return versions.newest(spark, base + "/table")


def heat_spell_stream(lines: DataFrame, baseline: DataFrame, state_dir: str, checkpoint: str) -> None:
    """Keep heat spells current as lines arrive, scored against a fixed packed ``baseline``.

    Each trigger stores its hot days and finds the spells of their stations anew
    from all hot days so far, so a late day can start, lengthen or join spells.
    Days that arrive twice change nothing.
    """
    days_dir, spells_dir = state_dir + "/hot_days", state_dir + "/spells"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = anomalies.scored_lines(batch.where(fw.element(F.col("value")) == "TMAX"), baseline)
        hot = spells.hot_days(scored.select(*STATION, "element", "date", "anomaly_type", "anomaly"))
        new = versions.write(hot.distinct(), days_dir)
        touched = versions.write(new.select(*STATION).distinct(), state_dir + "/touched")
        days = of_stations(versions.every(spark, days_dir), touched)
        versions.replace(spells.heat_spells(days), spells_dir, STATION, touched)

    _run(lines.writeStream.foreachBatch(refresh), checkpoint)


def streaming_heat_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat spells from the line stream, against the baseline stored before the stream first started."""
    base = _job_dir(spark, "heat_spells", tables_dir)
    baseline = versions.newest(spark, base + "/baseline")
    if baseline is None:
        moments = anomalies.baseline_moments(decode.observation_values(tables.station_lines(spark, tables_dir)))
        baseline = versions.write(anomalies.packed_baseline(moments), base + "/baseline")
    heat_spell_stream(stream_lines(spark, tables_dir), baseline, base, base + "/checkpoint")
    return versions.current(spark, base + "/spells", STATION, few=True)


# ---------------------------------------------------------------------------
# Deliveries: the current landing table and incremental anomaly refresh.

DELIVERY_KEYS = ["file_name", "landed_at"]
FILE = ["file_name"]


def delivery_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """The lines in ``batches`` parts of about equal size, cut between landing times."""
    shares = [i / batches for i in range(1, batches)]
    landed = F.unix_micros("landed_at")
    cuts = lines.agg(F.percentile_approx(landed, shares)).first()[0] if shares else []
    ends = [None, *sorted(set(cuts or [])), None]
    return [
        lines.where((F.lit(True) if low is None else landed > low) & (F.lit(True) if high is None else landed <= high))
        for low, high in zip(ends, ends[1:], strict=False)
    ]


def due_deliveries(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The newest delivery of each file of the batch, unless a newer one is ``known``."""
    newest = batch.groupBy(*FILE).agg(F.max("landed_at").alias("landed_at"))
    if known is None:
        return newest
    stored = known.groupBy(*FILE).agg(F.max("landed_at").alias("_stored"))
    due = newest.join(stored, FILE, "left").where("_stored IS NULL OR landed_at >= _stored")
    return due.select(*DELIVERY_KEYS)


def apply_deliveries(batch: DataFrame, table_dir: str) -> None:
    """Replace the lines of each file in the current-lines table by those of its newest delivery in the batch.

    The result depends on the deliveries seen, not on their order or batches.
    """
    due = due_deliveries(batch, versions.current(batch.sparkSession, table_dir, FILE))
    versions.replace(batch.join(due, DELIVERY_KEYS, "left_semi").select(*batch.columns), table_dir, FILE)


def station_file_upsert(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Apply the deliveries in landed order, in batches, to the current station-file table."""
    table_dir = _job_dir(spark, "current_lines", tables_dir) + "/table"
    for batch in delivery_batches(tables.station_lines(spark, tables_dir), batches):
        apply_deliveries(batch, table_dir)
    return versions.current(spark, table_dir, FILE)


def incremental_anomaly_refresh(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Apply deliveries in batches, refresh baseline and anomalies of touched stations only; the decade counts."""
    base = _refreshed(spark, tables_dir, "incremental", batches)
    return total_counts(spark, base + "/station_counts")


def current_anomalies(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """The stored scores of the latest station files, after applying all deliveries in batches."""
    base = _refreshed(spark, tables_dir, "current_anomalies", batches)
    return versions.current(spark, base + "/anomalies", STATION, few=True)


def _refreshed(spark: SparkSession, tables_dir: str, job: str, batches: int) -> str:
    """Apply all deliveries to the state tables of ``job``; the folder that holds them."""
    base = _job_dir(spark, job, tables_dir)
    for batch in delivery_batches(tables.station_lines(spark, tables_dir), batches):
        refresh_batch(spark, batch, base)
    return base


def refresh_batch(spark: SparkSession, batch: DataFrame, base: str) -> None:
    """Apply one batch of deliveries to the state tables under ``base``.

    * ``observations``: the lines of each file's latest delivery that hold observations;
    * ``anomalies``: their scores, replaced for every station that the old or new
      lines of the batch's files belong to, and for no other;
    * ``station_counts``: readings per station, decade and class;
    * ``files``: the delivery that each file's observations come from.

    The observations and files come last. Until then a repeated batch finds the
    same stations to refresh, so a stop at any point leaves nothing stale.
    """
    due = versions.write(due_deliveries(batch, versions.current(spark, base + "/files", FILE, few=True)), base + "/due")
    latest = batch.join(F.broadcast(due), DELIVERY_KEYS, "left_semi")
    arrived = versions.write(observed_lines(latest, keep=FILE), base + "/arrived")
    stored = versions.current(spark, base + "/observations", FILE, few=True)
    touched, merged = arrived.select(*STATION), arrived
    if stored is not None:
        touched = touched.unionByName(stored.join(F.broadcast(due), FILE, "left_semi").select(*STATION))
        merged = stored.join(F.broadcast(due), FILE, "left_anti").unionByName(arrived)
    touched = versions.write(touched.distinct(), base + "/touched")
    scored = anomalies.scored_lines(of_stations(merged, touched))
    versions.replace(scored.select(*anomalies.ANOMALY_COLUMNS), base + "/anomalies", STATION, touched)
    fresh = versions.newest(spark, base + "/anomalies").where("NOT _gone")
    versions.replace(analyses.class_counts(fresh, by=STATION), base + "/station_counts", STATION, touched)
    versions.replace(arrived, base + "/observations", FILE, due)
    versions.replace(due, base + "/files", FILE)

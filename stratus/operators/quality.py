"""Data-quality checks over raw lines, daily values and observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions import fixed_width as fw
from ..schemas import OBSERVED_ELEMENTS, TEMPERATURE_ELEMENTS

ELEMENT_PATTERN = r"^[A-Z0-9]{4}\z"


def _integer_field(width: int) -> str:
    """Alternation of every ``width``-character integer field: blanks, optional sign, digits, blanks.

    Right-aligned fields come first, as nearly all are.
    """
    shapes = []
    for trail in range(width):
        for digits in range(1, width - trail + 1):
            lead = width - trail - digits
            shapes.append(" " * lead + f"[0-9]{{{digits}}}" + " " * trail)
            if lead:
                shapes.append(" " * (lead - 1) + f"[+-][0-9]{{{digits}}}" + " " * trail)
    return "(?>" + "|".join(shapes) + ")"


# A line (no line end, not cut inside a value field) whose complete value
# fields all hold integers: the header, whole slots, then at most one last
# value field with part of its flags. All shapes of a field are equally long,
# so there is never a reason to go back to another one.
_FIELD = _integer_field(fw.VALUE_WIDTH)
CLEAN_SLOTS_PATTERN = rf"(?s)^.{{{fw.FIRST_SLOT - 1}}}(?:{_FIELD}.{{3}})*+(?:{_FIELD}.{{0,2}})?\z"


def malformed_reason(value: Column) -> Column:
    """The first reason a raw line cannot be decoded cleanly, or NULL.

    empty; cut (under 21 characters once one trailing carriage return is
    removed, or ending inside a day's value field); long (over 269); bad_year;
    bad_month; bad_element; bad_value (a complete value field that is not an
    integer).
    """
    line = fw.without_line_end(value)
    n = F.length(line)
    last_start = fw.slot_start(fw.DAYS_PER_LINE)
    inside_value = (n >= fw.FIRST_SLOT) & (n < last_start + fw.VALUE_WIDTH - 1) & (
        (n - fw.FIRST_SLOT) % fw.SLOT_WIDTH < fw.VALUE_WIDTH - 1
    )
    month = fw.month(value)
    # Every complete value field is an integer exactly when the whole line
    # matches CLEAN_SLOTS_PATTERN: one compiled regex per line.
    bad_value = ~line.rlike(CLEAN_SLOTS_PATTERN)
    return (
        F.when(F.length(value) == 0, "empty")
        .when((n < fw.FIRST_SLOT - 1) | inside_value, "cut")
        .when(n > fw.LINE_LENGTH, "long")
        .when(fw.year(value).isNull(), "bad_year")
        .when(month.isNull() | ~month.between(1, 12), "bad_month")
        .when(~fw.element(value).rlike(ELEMENT_PATTERN), "bad_element")
        .when(bad_value, "bad_value")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail decoding, with all input columns and the first reason found."""
    return lines.withColumn("reason", malformed_reason(F.col("value"))).where(F.col("reason").isNotNull())


def reason_counts(malformed: DataFrame) -> DataFrame:
    return malformed.groupBy("reason").agg(F.count("*").alias("lines"))


def duplicate_records(lines: DataFrame) -> DataFrame:
    """(station_id, year, month, element) records held by two or more lines.

    copies = lines, variants = distinct line texts (one trailing carriage
    return removed), files = distinct file names.
    """
    v = F.col("value")
    df = lines.select(
        fw.station_id(v).alias("station_id"),
        fw.year(v).alias("year"),
        fw.month(v).alias("month"),
        fw.element(v).alias("element"),
        fw.without_line_end(v).alias("text"),
        "file_name",
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    keys = ["station_id", "year", "month", "element"]
    # Collapse exact repeats first so a heavily repeated record shuffles once per variant.
    per_text = df.groupBy(*keys, "text", "file_name").agg(F.count("*").alias("c"))
    return (
        per_text.groupBy(*keys)
        .agg(
            F.sum("c").alias("copies"),
            F.count_distinct("text").alias("variants"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def quality_flag_counts(lines: DataFrame) -> DataFrame:
    """Non-missing day values per (element, quality flag); a blank or absent flag is ' '."""
    v = F.col("value")
    df = lines.select(fw.element(v).alias("element"), v.alias("_line"), F.explode(fw.day_index()).alias("_i"))
    text = fw.value_text_at(F.col("_line"), F.col("_i"))
    qflag = fw.qflag_text_at(F.col("_line"), F.col("_i"))
    flag = F.when(qflag == "", " ").otherwise(qflag)
    return (
        df.where(text.rlike(fw.INTEGER_PATTERN) & (F.trim(text) != str(fw.MISSING_VALUE)))
        .groupBy("element", flag.alias("qflag"))
        .agg(F.count("*").alias("values"))
    )


def element_inventory(days: DataFrame) -> DataFrame:
    """Per (station_id, element): first and last year, distinct years, day values."""
    per_year = (
        days.where(F.col("year").isNotNull())
        .groupBy("station_id", "element", "year")
        .agg(F.count("*").alias("c"))
    )
    return per_year.groupBy("station_id", "element").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("years"),
        F.sum("c").alias("day_values"),
    )


def tmin_above_tmax(obs: DataFrame) -> DataFrame:
    """Station days whose least TMIN exceeds their greatest TMAX."""
    t = F.col("temperature")
    per_day = (
        obs.where(F.col("date").isNotNull() & F.col("element").isin(*TEMPERATURE_ELEMENTS))
        .groupBy("station_id", "year", "date")
        .agg(
            F.max(F.when(F.col("element") == "TMAX", t)).alias("max_tmax"),
            F.min(F.when(F.col("element") == "TMIN", t)).alias("min_tmin"),
        )
    )
    return per_day.where(F.col("min_tmin") > F.col("max_tmax")).drop("year")


def impossible_dates(obs: DataFrame) -> DataFrame:
    """Observations whose (year, month, day) is no real calendar date."""
    return obs.where(F.col("date").isNull())


def baseline_support(moments: DataFrame) -> DataFrame:
    """Per (element, n) of temperature baselines: how many keys rest on n values."""
    return (
        moments.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
        .groupBy("element", "n")
        .agg(F.count("*").alias("keys"))
    )


def missing_value_rate(lines: DataFrame) -> DataFrame:
    """Per (station_id, element): days the months have, days reported missing, and the share.

    Only days that exist in each line's month count; a slot holding -9999 or
    nothing readable is missing. Evaluated per line without exploding it.
    """
    v = F.col("value")
    year, month = fw.year(v), fw.month(v)
    dim = calendar.days_in_month(year, month)
    recs = lines.select(
        fw.station_id(v).alias("station_id"),
        fw.element(v).alias("element"),
        year.alias("year"),
        month.alias("month"),
        dim.alias("dim"),
        v.alias("line"),
    ).where(
        F.col("year").isNotNull()
        & F.col("month").between(1, 12)
        & F.col("element").isin(*OBSERVED_ELEMENTS)
    )
    missing = F.lit(0)
    for d in range(1, fw.DAYS_PER_LINE + 1):
        x = fw.parse_int(fw.value_text(F.col("line"), d))
        missing = missing + F.when(
            (F.col("dim") >= d) & (x.isNull() | (x == fw.MISSING_VALUE)), 1
        ).otherwise(0)
    per_line = recs.select("station_id", "element", F.col("dim").alias("possible"), missing.alias("missing"))
    return (
        per_line.groupBy("station_id", "element")
        .agg(
            F.sum("possible").cast("long").alias("possible_days"),
            F.sum("missing").cast("long").alias("missing_days"),
        )
        .withColumn("missing_rate", F.col("missing_days") / F.col("possible_days"))
    )


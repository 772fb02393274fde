"""Column expressions that slice the fixed-width monthly station line.

A line holds one station, year, month and element and then 31 day slots. Every
field is taken from the characters the line actually has, nothing trimmed, so a
short line simply yields shorter (or empty) fields. All expressions are
built-in Spark functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based start and width of the header fields.
STATION_START, STATION_WIDTH = 1, 11
YEAR_START, YEAR_WIDTH = 12, 4
MONTH_START, MONTH_WIDTH = 16, 2
ELEMENT_START, ELEMENT_WIDTH = 18, 4

# Day d (1-31) starts at 22 + 8 * (d - 1): a 5-character value in tenths, then
# the measurement, quality and source flags, one character each.
FIRST_SLOT = 22
SLOT_WIDTH = 8
VALUE_WIDTH = 5
MFLAG_OFFSET, QFLAG_OFFSET, SFLAG_OFFSET = 5, 6, 7
DAYS_PER_LINE = 31

# Raw value that marks a missing day.
MISSING_VALUE = -9999

# Length of a clean line, without line end.
LINE_LENGTH = FIRST_SLOT - 1 + SLOT_WIDTH * DAYS_PER_LINE

# An integer field: an optionally signed digit string with blanks around it.
# `\z` (not `$`) so that a trailing carriage return never passes.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def parse_int(text: Column) -> Column:
    """The integer a fixed-width field holds, or NULL (empty fields included)."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).cast("int"))


def station_id(line: Column) -> Column:
    return F.substring(line, STATION_START, STATION_WIDTH)


def year(line: Column) -> Column:
    return parse_int(F.substring(line, YEAR_START, YEAR_WIDTH))


def month(line: Column) -> Column:
    return parse_int(F.substring(line, MONTH_START, MONTH_WIDTH))


def element(line: Column) -> Column:
    return F.substring(line, ELEMENT_START, ELEMENT_WIDTH)


def slot_start(day: int) -> int:
    """1-based position of the value field of ``day`` (1-31)."""
    return FIRST_SLOT + SLOT_WIDTH * (day - 1)


def value_text(line: Column, day: int) -> Column:
    return F.substring(line, slot_start(day), VALUE_WIDTH)


def qflag_text(line: Column, day: int) -> Column:
    return F.substring(line, slot_start(day) + QFLAG_OFFSET, 1)


def day_values(line: Column) -> Column:
    """ARRAY<INT> of the 31 day values; -9999 kept, unreadable slots NULL."""
    return F.array(*[parse_int(value_text(line, d)) for d in range(1, DAYS_PER_LINE + 1)])


def day_index() -> Column:
    """Constant ARRAY<INT> of the 0-based day positions 0-30, for ``posexplode``.

    Exploding the day index and slicing each day at a computed position keeps
    the generated code the same size whatever the number of slots, so a scan,
    the explode and the first aggregation fuse into one compiled stage.
    """
    return F.array(*[F.lit(i) for i in range(DAYS_PER_LINE)])


def field_bytes(line: Column) -> Column:
    """The line as BINARY with one byte per character, from which fields are cut without counting characters.

    Characters that no integer field has, though a cast would take them, become '?'.
    Most lines have none and are only looked through. NULL gives no bytes, so that
    filters on fields don't need the bytes a second time to rule it out.
    """
    clean = F.when(line.rlike(r"^[ -\-/-~]*\z"), line).otherwise(F.regexp_replace(line, r"[^ -\-/-~]", "?"))
    return F.coalesce(clean, F.lit("")).cast("binary")


def value_at(fields: Column, index: Column) -> Column:
    """The integer in the value field of the day at 0-based ``index``, or NULL, from :func:`field_bytes`."""
    text = F.substring(fields, index * SLOT_WIDTH + FIRST_SLOT, F.lit(VALUE_WIDTH)).cast("string")
    return text.try_cast("int")


def qflag_at(fields: Column, index: Column) -> Column:
    """The quality flag of the day at 0-based ``index``, from :func:`field_bytes`."""
    return F.substring(fields, index * SLOT_WIDTH + (FIRST_SLOT + QFLAG_OFFSET), F.lit(1)).cast("string")


def value_text_at(line: Column, index: Column) -> Column:
    """The value field of the day at 0-based ``index`` (a column)."""
    return F.substring(line, index * SLOT_WIDTH + FIRST_SLOT, F.lit(VALUE_WIDTH))


def qflag_text_at(line: Column, index: Column) -> Column:
    return F.substring(line, index * SLOT_WIDTH + (FIRST_SLOT + QFLAG_OFFSET), F.lit(1))


def without_line_end(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)

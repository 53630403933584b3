"""Column expressions shared by the jobs.

Every function maps Columns to a Column built from native Spark expressions, so
whole-stage code generation covers them and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as true for fraud labels; anything else (and null) is false,
# except text that reads as the number 1 (such as "1.0").
TRUTHY_TEXT = ["1", "true", "t", "yes", "y"]

# Money written as an optional minus, digits and at most two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Zone of the local hour-of-day reports.
LOCAL_ZONE = "Europe/London"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon_text(c: str | Column) -> Column:
    """Trimmed, upper-cased text (segment names arrive in mixed case with blanks)."""
    return F.upper(F.trim(col(c)))


# A date-time in UTC: space or T, optional fraction, optional Z.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"

# Last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999


def event_time(c: str | Column) -> Column:
    """Event time from text: epoch milliseconds when all digits, else a date-time in UTC (ISO_PATTERN).

    Anything else (junk, dates alone, offsets, impossible dates, times past the
    year 9999) is null.  The session's time zone does not matter.
    """
    text = col(c)
    ms = text.try_cast("bigint")
    digits = text.rlike("^[0-9]+$")
    epoch = F.timestamp_millis(F.when(digits & (ms <= F.lit(MAX_EPOCH_MS)), ms))
    iso = F.when(text.rlike(ISO_PATTERN) & ~text.startswith("0000"),
                 F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))).try_cast("timestamp")
    return F.when(digits, epoch).otherwise(iso)


def utc_hour(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def local_hour(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Hour 0-23 of a timestamp in ``zone`` (daylight saving applied)."""
    return utc_hour(F.from_utc_timestamp(col(ts), zone))


def utc_date(ts: str | Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in the feeds; Spark would otherwise sort NaN above every number."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def truthy(c: str | Column) -> Column:
    """Truthy label text: trimmed, lower-cased in TRUTHY_TEXT, or a number equal to 1; null is false."""
    text = F.lower(F.trim(col(c).cast("string")))
    as_number = text.try_cast("double")
    return F.coalesce(text.isin(TRUTHY_TEXT) | (as_number == F.lit(1.0)), F.lit(False))


def amount(c: str | Column) -> Column:
    """Money text to decimal(18,2): trimmed text matching AMOUNT_PATTERN, else null."""
    text = F.trim(col(c))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def ge_false_on_null(x: Column, threshold: Column) -> Column:
    """x >= threshold, with a null on either side read as false."""
    return F.coalesce(x >= threshold, F.lit(False))


def flag(cond: Column) -> Column:
    """Boolean (null as false) to 0/1 int."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def strict_greatest(*cols: Column) -> Column:
    """Greatest of the arguments, null when any argument is null.

    Spark's ``greatest`` skips nulls; the margin reports need the null to win.
    """
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cols))


def whole(c: str | Column) -> Column:
    """Round to the nearest integer, halves away from zero."""
    return F.round(col(c), 0).cast("long")


def bucket(c: str | Column) -> Column:
    """Integer bucket: the value with its fraction dropped (toward zero)."""
    return col(c).cast("long")


def both_present(a: Column, b: Column) -> Column:
    return a.isNotNull() & b.isNotNull()


def exact_match(a: Column, b: Column) -> Column:
    """True when both values are present and equal (false otherwise, never null)."""
    return both_present(a, b) & F.coalesce(a == b, F.lit(False))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (null counts as false, no rows as 0)."""
    return F.count_if(cond)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))

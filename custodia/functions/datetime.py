"""Time-zone independent date and time expressions.

Every expression here gives the same answer whatever `spark.sql.session.timeZone`
is: text is parsed with an explicit UTC offset and instants are turned into
calendar dates through epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text for date-time values: yyyy-MM-dd, optionally followed by a blank or T,
# HH:mm:ss and an optional Z. Anything else (leading or trailing blanks included) is rejected.
DATETIME_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})Z?)?\z"

MICROS_PER_DAY = 86_400_000_000


def parse_utc_text(text: Column) -> Column:
    """Parse date-time text as a UTC instant; null when the text is not a real date and time."""
    day = F.regexp_extract(text, DATETIME_TEXT, 1)
    clock = F.regexp_extract(text, DATETIME_TEXT, 2)
    full = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock), F.lit("Z"))
    return F.when(text.rlike(DATETIME_TEXT), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ssX")))


def without_zone_as_utc(ts: Column) -> Column:
    """A timestamp without time zone as the instant that its clock shows in UTC."""
    return F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def date_key(day: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def utc_text(ts: Column) -> Column:
    """Instant as `yyyy-MM-dd HH:mm:ss[.ffffff]` in UTC."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = (of_day / 1_000_000).cast("long")
    frac = F.pmod(of_day, F.lit(1_000_000))
    clock = F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs / 60) % 60).cast("int"), (secs % 60).cast("int")
    )
    base = F.concat(utc_date(ts).cast("string"), F.lit(" "), clock)
    return F.when(ts.isNull(), F.lit(None)).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))

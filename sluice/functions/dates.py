"""Date expressions: bound defaults and parsing, local calendar days, path dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def default_bound(text: Column, day: Column) -> Column:
    """``text`` unless it is null or '', then ``day`` as yyyy-MM-dd."""
    return F.when(text.isNull() | (text == ""), F.date_format(day, "yyyy-MM-dd")).otherwise(text)


def parse_day(text: Column) -> Column:
    """A date from year-month-day text with 1- or 2-digit month and day; null when not a real day."""
    return F.when(text.rlike(DAY_PATTERN), F.call_function("try_to_date", text, F.lit("yyyy-M-d")))


def parse_iso_day(text: Column) -> Column:
    """A date from strict yyyy-MM-dd text; null otherwise."""
    return F.when(text.rlike(ISO_DAY_PATTERN), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))


def local_date(ts: Column, tz: str = SEOUL) -> Column:
    """Calendar date of an instant in time zone ``tz``, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts.cast("timestamp_ntz")))


def local_midnight_text(ts: Column, tz: str = SEOUL, offset: str = "+09:00") -> Column:
    """``yyyy-MM-ddT00:00<offset>`` for the local day of an instant."""
    return F.concat(F.date_format(local_date(ts, tz), "yyyy-MM-dd"), F.lit("T00:00" + offset))


def path_date(path: Column) -> Column:
    """The yyyyMMdd day that precedes ``_data.json`` at the end of a landing path."""
    digits = F.regexp_extract(path, r"([0-9]{8})_data\.json$", 1)
    return F.call_function("try_to_date", digits, F.lit("yyyyMMdd"))


def hour_utc(ts: Column) -> Column:
    """An instant truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)

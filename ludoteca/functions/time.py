"""Time columns: capture times from file names, epoch seconds, UTC days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A snapshot file is named <YYYY-MM-DD_HH-MM-SS>.json, the UTC capture time.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capture_time(path) -> Column:
    """UTC capture time carried in a snapshot file name; NULL when the name holds none.

    Built from fixed positions and an ISO cast rather than a regex and a pattern parse:
    it runs on every usage row, so it must stay cheap.
    """
    name = F.substring_index(_col(path), "/", -1)

    def part(start: int, length: int) -> Column:
        return F.substr(name, F.lit(start), F.lit(length))

    iso = F.concat(part(1, 10), F.lit(" "), part(12, 2), F.lit(":"), part(15, 2), F.lit(":"),
                   part(18, 2), F.lit("Z"))
    shaped = (part(11, 1) == "_") & (part(14, 1) == "-") & (part(17, 1) == "-")
    return F.when(shaped, iso.try_cast("timestamp"))


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds (number or text) to a timestamp; 0 gives 1970-01-01, NULL stays NULL."""
    return F.timestamp_seconds(_col(seconds).try_cast("long"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def as_date(value) -> Column:
    """A literal date from a `date`, or a column of dates."""
    if isinstance(value, (_dt.date, str)):
        return F.lit(_dt.date.fromisoformat(str(value)))
    return _col(value)


def days_since(ts, as_of) -> Column:
    """Whole calendar days from the UTC date of `ts` to `as_of`, as int."""
    return F.datediff(as_date(as_of), utc_date(ts)).cast("int")


def minutes_to_hours(minutes) -> Column:
    """Minutes (number or text) to hours, rounded half up to 2 places."""
    m = _col(minutes).try_cast("long")
    return hours_from_minutes(m)


def hours_from_minutes(total_minutes) -> Column:
    """An exact minute count divided by 60 and rounded half up to 2 places, as double.

    Decimal arithmetic keeps the rounding exact for any sum of minutes.
    """
    m = _col(total_minutes).cast("decimal(38,0)")
    return F.round(m / F.lit(60).cast("decimal(2,0)"), 2).cast("double")


def half_up_ratio(part: Column, whole: Column) -> Column:
    """part / whole of two exact decimals, not negative, rounded once: half up to 2 places, as double."""
    hundredths = F.call_function("div", part * 200 + whole, F.nullif(whole * 2, F.lit(0)))
    return (hundredths / 100).cast("double")


def percent(part, whole) -> Column:
    """100 * part / whole rounded half up to 2 places (NULL when whole is 0 or NULL).

    Both are at least 0 and have at most 2 decimal places.
    """
    return half_up_ratio(_col(part).cast("decimal(20,2)") * 100, _col(whole).cast("decimal(20,2)"))

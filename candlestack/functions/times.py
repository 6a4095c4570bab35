"""Time text and calendar expressions.

All candle times are UTC wall-clock values held as zone-less timestamps.
Every expression here is zone-free: it gives the same answer whatever the
session time zone, by building timestamps from their parts or from an
offset to the zone-less epoch instead of parsing with a zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a UTC time.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"       # 2026-02-10T12:59:59Z
COMPACT_FORMAT = "yyyyMMdd'T'HHmmss'Z'"       # 20260210T125721Z
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
COMPACT_PATTERN = r"^[0-9]{8}T[0-9]{6}Z\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
# The largest epoch milliseconds, either side of 1970, a timestamp can hold.
MOST_EPOCH_MS = 9_223_372_036_854_775


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_literal(moment: datetime.datetime) -> Column:
    """A zone-less timestamp literal, which a filter can hand to the Parquet scan."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _from_parts(text: Column, y: int, mo: int, d: int, h: int, mi: int, s: int) -> Column:
    """Zone-less timestamp from fixed-position digits; null if not a real time."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    sec = part(s, 2)
    return F.when(sec < 60, F.try_make_timestamp_ntz(part(y, 4), part(mo, 2), part(d, 2),
                                                     part(h, 2), part(mi, 2), sec))


def iso_text_to_ntz(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to a zone-less timestamp; null for any other text."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), _from_parts(c, 1, 6, 9, 12, 15, 18))


def compact_stamp_to_ntz(c: Column | str) -> Column:
    """``yyyyMMddTHHmmssZ`` run stamp to a zone-less timestamp; null for any other text."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_PATTERN), _from_parts(c, 1, 5, 7, 10, 12, 14))


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp, the fraction of a second truncated."""
    ms = _col(ms).cast("long")
    whole_seconds = F.floor(ms / F.lit(1000))
    return F.timestamp_add("SECOND", whole_seconds, epoch())


def ntz_to_iso(ts: Column | str) -> Column:
    return F.date_format(_col(ts), ISO_FORMAT)


def ntz_to_compact(ts: Column | str) -> Column:
    """The compact run stamp of a time, fraction truncated (run and file names)."""
    return F.date_format(_col(ts), COMPACT_FORMAT)


def epoch_text_to_ntz(c: Column | str) -> Column:
    """Integer text as epoch milliseconds; null for other text and for times no timestamp can hold."""
    c = _col(c)
    ms = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))
    return F.when(ms.between(-MOST_EPOCH_MS, MOST_EPOCH_MS), epoch_ms_to_ntz(ms))


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """Epoch ms as ISO text.  Truncating keeps 12:59:59.999 in its own hour."""
    return ntz_to_iso(epoch_ms_to_ntz(ms))


def candle_instant(c: Column | str) -> Column:
    """Read a tidy open or close time: ISO text, or an integer meaning epoch ms.

    Any other text (and null) gives null, so callers skip it.
    """
    c = _col(c)
    return F.coalesce(iso_text_to_ntz(c), epoch_text_to_ntz(c))


def time_key(ts: Column | str) -> Column:
    """Time dimension id: whole seconds since 1970-01-01 00:00:00."""
    return F.timestamp_diff("SECOND", epoch(), _col(ts))


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def calendar_columns(ts: str = "ts_utc", with_key: bool = True) -> list[Column]:
    """The time dimension's columns for the instant in column ``ts``.

    The week is the ISO 8601 week while the year stays the calendar year,
    so 2027-01-01 is year 2027, week 53.
    """
    t = F.col(ts)
    key = [time_key(t).alias("time_id")] if with_key else []
    return key + [
        t.alias("ts_utc"),
        F.to_date(t).alias("date"),
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.hour(t).cast("int").alias("hour"),
        day_of_week(t).alias("day_of_week"),
        F.weekofyear(t).cast("int").alias("week_of_year"),
    ]


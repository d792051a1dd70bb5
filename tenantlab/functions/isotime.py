"""UTC time text ``YYYY-MM-DDTHH:MM:SSZ`` <-> instants and epoch seconds.

Every expression here gives the same answer in any session time zone:
parsing uses an explicit offset pattern, and formatting, dates, months and
hours are computed arithmetically from epoch seconds instead of through the
session zone (which would shift times and break in daylight-saving gaps).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(text) -> Column:
    """Instant (TIMESTAMP) of ISO UTC text; null for null or malformed text.

    The strict pattern check rejects every other layout the built-in cast
    would accept (dates alone, fractions, offsets, padding); the cast then
    rejects impossible dates and times. Its ``Z`` makes the result UTC in any
    session zone, and it costs about half a pattern-based parse.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_REGEX), t.try_cast("timestamp"))


def iso_epoch(text) -> Column:
    """Epoch seconds (BIGINT) of ISO UTC text; null for null or malformed text."""
    return F.unix_seconds(parse_iso(text))


def epoch_to_ts(epoch) -> Column:
    """Instant of epoch seconds."""
    return F.timestamp_seconds(_col(epoch))


def format_iso(epoch) -> Column:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, whatever the session zone.

    The epoch is added to a TIMESTAMP_NTZ origin, whose text form carries no
    zone, so neither the session zone nor daylight-saving gaps apply; the
    input expression is referenced once.
    """
    ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), _col(epoch).cast("decimal(18,6)")
    )
    return F.concat(F.translate(ntz.cast("string"), " ", "T"), F.lit("Z"))


def add_days_epoch(epoch, days) -> Column:
    """Epoch seconds plus whole 24-hour days (no daylight-saving drift)."""
    return _col(epoch) + _col(days).cast("bigint") * SECONDS_PER_DAY


def utc_date(epoch) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch) -> Column:
    """First day of the UTC month of epoch seconds."""
    return F.trunc(utc_date(epoch), "month")


def month_index(date_col) -> Column:
    """Months since year 0 of a date: year * 12 + month - 1."""
    d = _col(date_col)
    return F.year(d) * 12 + F.month(d) - 1


def utc_hour_start(epoch) -> Column:
    """Instant at the start of the UTC hour of epoch seconds."""
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(3600)))


def to_epoch_seconds(value: str | _dt.date | _dt.datetime) -> int:
    """Driver-side conversion of a window bound to epoch seconds.

    Dates and texts without an offset are read as UTC, never in the host zone.
    """
    if isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    if isinstance(value, _dt.date):
        return int(_dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp())
    raise TypeError(f"cannot read {value!r} as a time")

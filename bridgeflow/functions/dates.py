"""Time conversions that do not depend on the session time zone.

Feed timestamps are epoch numbers; a UTC calendar day is an integer division
of the epoch, so the conversions below give the same dates whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_S_PER_DAY = 86_400
_US_PER_DAY = 86_400_000_000


def utc_date_from_epoch_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).cast("int"))


def utc_date_from_epoch_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / F.lit(_S_PER_DAY)).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_midnight(date: Column) -> Column:
    """The instant a UTC calendar day starts."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(_S_PER_DAY))


def utc_instant(value: _dt.datetime) -> Column:
    """A literal instant from a naive UTC or an aware datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))

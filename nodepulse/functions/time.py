"""Wall-clock and epoch conversions.

The sample tables carry local wall-clock times (fixed offset UTC-06:00) as
``TIMESTAMP_NTZ``; the traffic feed carries zoned UTC instants and the
help-desk feed epoch seconds.  Every conversion here uses an explicit fixed
offset and gives the same result in every session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from nodepulse.config import LOCAL_OFFSET

__all__ = [
    "ntz", "to_local_time", "instant_of_local", "epoch_to_local", "format_epoch",
    "shift_time", "stamp_now", "epoch_of_local", "parse_local",
]


def parse_local(ts: str) -> _dt.datetime:
    return _dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")


def ntz(ts: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(ts).cast("timestamp_ntz")


def stamp_now(as_of: str) -> Column:
    """The run time, resolved once per run, as a wall-clock literal."""
    return ntz(as_of)


def shift_time(c: Column, seconds: int) -> Column:
    """``c`` moved by a whole number of seconds (negative moves back)."""
    return c + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def to_local_time(utc: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Instant to wall-clock ``TIMESTAMP_NTZ`` at a fixed offset, whatever the session zone."""
    micros = F.unix_micros(utc) + F.lit(_offset_seconds(offset) * 1_000_000)
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return ntz("1970-01-01 00:00:00") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def instant_of_local(ts: str, offset: str = LOCAL_OFFSET) -> Column:
    """The instant of a wall-clock time string as a ``TIMESTAMP`` literal."""
    return F.timestamp_seconds(F.lit(epoch_of_local(ts, offset)))


def epoch_to_local(seconds: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Epoch seconds to wall-clock ``TIMESTAMP_NTZ`` at a fixed offset."""
    return to_local_time(F.timestamp_seconds(seconds), offset)


def format_epoch(seconds: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text; NULL stays NULL."""
    return F.date_format(epoch_to_local(seconds, offset), "yyyy-MM-dd HH:mm:ss")


def epoch_of_local(ts: str, offset: str = LOCAL_OFFSET) -> int:
    """Epoch seconds of a wall-clock time string (computed on the driver, a constant)."""
    naive = parse_local(ts)
    return int((naive - _dt.timedelta(seconds=_offset_seconds(offset)) - _dt.datetime(1970, 1, 1)).total_seconds())

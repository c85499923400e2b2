"""Epoch seconds, instants, local calendar fields and epoch-aligned buckets.

Readings store instants as epoch seconds (UTC).  Calendar fields are always
those of local wall time in a named zone.  The zone's UTC offset per row is
taken from its transition table and the fields follow by integer
arithmetic, which keeps them in generated code, is many times cheaper than
a per-row zone lookup and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Montevideo"

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

_STEP_SECONDS = {
    "1 minute": MINUTE, "1 minutes": MINUTE, "minute": MINUTE,
    "15 minutes": QUARTER_HOUR, "quarter hour": QUARTER_HOUR,
    "1 hour": HOUR, "hour": HOUR, "60 minutes": HOUR,
    "1 day": DAY, "day": DAY,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_seconds(step) -> int:
    """Bucket width in seconds, from a number or a phrase like '15 minutes'."""
    if isinstance(step, (int, float)):
        return int(step)
    key = step.strip().lower()
    if key in _STEP_SECONDS:
        return _STEP_SECONDS[key]
    amount, unit = key.split()
    unit = unit.rstrip("s")
    scale = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}[unit]
    return int(float(amount) * scale)


def epoch_to_instant(epoch) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant)."""
    return F.timestamp_seconds(_col(epoch))


_NTZ_EPOCH = "1970-01-01 00:00:00"


def epoch_to_utc_wall(epoch) -> Column:
    """Epoch seconds as zone-free UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", _col(epoch), F.to_timestamp_ntz(F.lit(_NTZ_EPOCH)))


@lru_cache(maxsize=32)
def zone_transitions(tz: str, first_year: int = 1900, last_year: int = 2100) -> tuple:
    """UTC offsets of a zone as ((start_epoch, offset_seconds), ...), oldest first.

    Found by scanning the zone database day by day and locating each change
    to the second; the first entry starts at minus infinity (None).
    """
    zone = ZoneInfo(tz)

    def offset(t: int) -> int:
        return int(dt.datetime.fromtimestamp(t, zone).utcoffset().total_seconds())

    t = int(dt.datetime(first_year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    stop = int(dt.datetime(last_year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    current = offset(t)
    out = [(None, current)]
    while t < stop:
        nxt = t + DAY
        o = offset(nxt)
        if o != current:
            lo, hi = t, nxt
            while hi - lo > 1:
                mid = (lo + hi) // 2
                if offset(mid) == current:
                    lo = mid
                else:
                    hi = mid
            out.append((hi, o))
            current = o
        t = nxt
    return tuple(out)


def _offset_tree(e: Column, spans: tuple) -> Column:
    if len(spans) == 1:
        return F.lit(spans[0][1])
    mid = len(spans) // 2
    return F.when(e < F.lit(spans[mid][0]), _offset_tree(e, spans[:mid])).otherwise(
        _offset_tree(e, spans[mid:]))


def utc_offset(epoch, tz: str = DEFAULT_TZ) -> Column:
    """Seconds to add to an epoch to get local wall time in ``tz``.

    A balanced comparison tree over the zone's transitions, so a row costs
    a handful of integer comparisons instead of a zone-rules lookup.
    """
    spans = zone_transitions(tz)
    return _offset_tree(_col(epoch), spans).cast("bigint")


def local_seconds(epoch, tz: str = DEFAULT_TZ) -> Column:
    """Local wall time as seconds since 1970-01-01 00:00 (zone-free)."""
    return _col(epoch) + utc_offset(epoch, tz)


def epoch_to_local(epoch, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds as local wall time in ``tz`` (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", local_seconds(epoch, tz), F.to_timestamp_ntz(F.lit(_NTZ_EPOCH)))


def _local_day_number(epoch, tz: str) -> Column:
    return F.floor(local_seconds(epoch, tz) / F.lit(DAY)).cast("int")


def local_date(epoch, tz: str = DEFAULT_TZ) -> Column:
    return F.date_from_unix_date(_local_day_number(epoch, tz))


def local_year(epoch, tz: str = DEFAULT_TZ) -> Column:
    return F.year(local_date(epoch, tz))


def local_month(epoch, tz: str = DEFAULT_TZ) -> Column:
    return F.month(local_date(epoch, tz))


def local_hour(epoch, tz: str = DEFAULT_TZ) -> Column:
    return F.floor(F.pmod(local_seconds(epoch, tz), F.lit(DAY)) / F.lit(HOUR)).cast("int")


def local_minute(epoch, tz: str = DEFAULT_TZ) -> Column:
    return F.floor(F.pmod(local_seconds(epoch, tz), F.lit(HOUR)) / F.lit(MINUTE)).cast("int")


def local_weekday(epoch, tz: str = DEFAULT_TZ) -> Column:
    """Weekday of local time, Monday = 0 to Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(_local_day_number(epoch, tz) + F.lit(3), F.lit(7)).cast("int")


def month_label(epoch, tz: str = DEFAULT_TZ) -> Column:
    """Local 'YYYY-MM' of an epoch, the key of monthly partitions."""
    day = local_date(epoch, tz)
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def month_start(epoch, tz: str = DEFAULT_TZ) -> Column:
    """First day of the local month of an epoch (a DATE)."""
    return F.trunc(local_date(epoch, tz), "month")


def slot_label(hour, minute) -> Column:
    """Zero-padded 'HH:MM'."""
    return F.format_string("%02d:%02d", _col(hour), _col(minute))


def calendar_parts(epoch, tz: str = DEFAULT_TZ) -> dict[str, Column]:
    """Local date, year, month, day, hour, minute, weekday and slot label."""
    day = local_date(epoch, tz)
    hour = local_hour(epoch, tz)
    minute = local_minute(epoch, tz)
    return {
        "local_date": day,
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": hour,
        "minute": minute,
        "weekday": local_weekday(epoch, tz),
        "slot": slot_label(hour, minute),
    }


def bucket_start(epoch, step) -> Column:
    """Start of the epoch-aligned bucket [start, start + step) holding an epoch."""
    width = step_seconds(step)
    e = _col(epoch)
    return (e - F.pmod(e, F.lit(width))).cast("bigint")


def iso_to_epoch(text, pattern: str = "yyyy-MM-dd HH:mm:ssX") -> Column:
    """Text like '2019-08-01 03:00:00Z' as epoch seconds; null when it does not parse."""
    return F.unix_seconds(F.try_to_timestamp(_col(text), F.lit(pattern)))


def date_to_epoch(day, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds at which a DATE begins: local midnight, or the clock change that skips it."""
    spans = zone_transitions(tz)
    # In wall time, a new offset holds from the later of the two readings of the clock at its change.
    changes = [(t + max(old, new), new) for (_, old), (t, new) in zip(spans, spans[1:])]
    wall = F.unix_date(_col(day)).cast("bigint") * F.lit(DAY)
    return wall - _offset_tree(wall, (spans[0], *changes)).cast("bigint")


def date_of(epoch: int, tz: str = DEFAULT_TZ) -> dt.date:
    """Local date of one instant, for limits that are worked out before a query runs."""
    return dt.datetime.fromtimestamp(epoch, ZoneInfo(tz)).date()


def first_instant(day: dt.date, tz: str = DEFAULT_TZ) -> int:
    """Epoch seconds at which a local date begins, a plain number that filters can push into a scan."""
    return int(dt.datetime.combine(day, dt.time(), ZoneInfo(tz)).timestamp())

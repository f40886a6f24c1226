"""Time column expressions. All times are UTC and handled in microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
MICROS_PER_MINUTE = 60_000_000
SLOT_MICROS = SLOT_MINUTES * MICROS_PER_MINUTE
HOUR_MICROS = 60 * MICROS_PER_MINUTE
DAY_MICROS = 24 * HOUR_MICROS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_lit(us: int) -> Column:
    """A timestamp literal from microseconds since the epoch (folds to a constant)."""
    return F.timestamp_micros(F.lit(int(us)))


def floor_time(c: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` since midnight UTC."""
    step = minutes * MICROS_PER_MINUTE
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def hour_floor(c: Column | str) -> Column:
    return floor_time(c, 60)


def on_grid(c: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """True when the time is exactly on a ``minutes`` boundary, to the microsecond."""
    return F.pmod(F.unix_micros(_col(c)), F.lit(minutes * MICROS_PER_MINUTE)) == 0


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def slots_between(later: Column | str, earlier: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Whole ``minutes`` steps from ``earlier`` to ``later`` (both on the grid)."""
    step = minutes * MICROS_PER_MINUTE
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(step)).cast("long")


def add_minutes(c: Column | str, minutes: int | Column) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_micros(F.unix_micros(_col(c)) + m.cast("long") * F.lit(MICROS_PER_MINUTE))


def minus_one_year(c: Column | str) -> Column:
    """One calendar year earlier, time of day kept; 29 February goes to 28 February."""
    return F.timestamp_add("YEAR", F.lit(-1), _col(c))


def calendar_key(c: Column | str) -> Column:
    """Year-free key of month, day and time of day: ``MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "MM-dd HH:mm:ss")


TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a time, fractions dropped."""
    return F.date_format(_col(c), TEXT_FORMAT)


def parse_timestamp_text(c: Column | str) -> Column:
    """Inverse of :func:`timestamp_text`; NULL when the text does not match exactly."""
    text = _col(c)
    shape = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shape, F.try_to_timestamp(text, F.lit(TEXT_FORMAT)))


def hour_of_day(c: Column | str) -> Column:
    return F.hour(_col(c))

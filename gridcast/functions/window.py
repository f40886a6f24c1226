"""The forecast window: one calendar year of history and a six-hour horizon.

For a clock reading ``as_of``: ``end`` is ``as_of`` floored to the 15-minute
slot, ``start`` is one calendar year before ``end`` (29 February goes to
28 February), ``score_start`` is the slot after ``end`` and ``score_end`` is
six hours after ``end``. Bounds are held as integer microseconds so that no
time zone ever enters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timecols import MICROS_PER_MINUTE, SLOT_MICROS, SLOT_MINUTES, micros_lit

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(t: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    delta = t - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=int(us))


def shift_years(t: dt.datetime, years: int) -> dt.datetime:
    try:
        return t.replace(year=t.year + years)
    except ValueError:
        return t.replace(year=t.year + years, day=28)


@dataclass(frozen=True)
class ForecastWindow:
    start_us: int
    end_us: int
    score_start_us: int
    score_end_us: int
    step_minutes: int = SLOT_MINUTES

    @property
    def step_us(self) -> int:
        return self.step_minutes * MICROS_PER_MINUTE

    @property
    def n_slots(self) -> int:
        """Slots from ``start`` to ``score_end`` inclusive."""
        return (self.score_end_us - self.start_us) // self.step_us + 1

    @property
    def horizon_slots(self) -> int:
        return (self.score_end_us - self.score_start_us) // self.step_us + 1

    def start(self) -> Column:
        return micros_lit(self.start_us)

    def end(self) -> Column:
        return micros_lit(self.end_us)

    def score_start(self) -> Column:
        return micros_lit(self.score_start_us)

    def score_end(self) -> Column:
        return micros_lit(self.score_end_us)

    def as_datetimes(self) -> dict[str, dt.datetime]:
        return {
            "start": from_micros(self.start_us),
            "end": from_micros(self.end_us),
            "score_start": from_micros(self.score_start_us),
            "score_end": from_micros(self.score_end_us),
        }


# The partition column of tables kept by day: the UTC date of a row's time.
DAY = "day"


def between(df: DataFrame, first_us: int, last_us: int, ts: str = "ts") -> DataFrame:
    """Rows from one time to another, both included; of a table kept by day only those days are read."""
    rows = df.where(F.col(ts).between(micros_lit(first_us), micros_lit(last_us)))
    if DAY not in df.columns:
        return rows
    return rows.where(F.col(DAY).between(*(from_micros(us).date().isoformat() for us in (first_us, last_us))))


# The shortest of the load lags that the forests predict from.
SMALLEST_LAG_MINUTES = 6 * 60


def forecast_window(
    as_of_us: int,
    lookback_years: int = 1,
    horizon_minutes: int = 6 * 60,
    step_minutes: int = SLOT_MINUTES,
) -> ForecastWindow:
    """The window for a clock reading given in microseconds since the epoch."""
    step = step_minutes * MICROS_PER_MINUTE
    end_us = as_of_us - (as_of_us % step)
    start_us = to_micros(shift_years(from_micros(end_us), -lookback_years))
    score_start_us = end_us + step
    score_end_us = end_us + horizon_minutes * MICROS_PER_MINUTE
    if horizon_minutes % step_minutes or score_end_us < score_start_us:
        raise ValueError("the horizon must be a positive whole number of slots")
    if horizon_minutes > SMALLEST_LAG_MINUTES:
        raise ValueError("the horizon must not exceed the smallest load lag, or lags would read forecast slots")
    return ForecastWindow(start_us, end_us, score_start_us, score_end_us, step_minutes)


def latest_micros(df: DataFrame, col: str = "ts") -> int | None:
    """Largest time in a column as microseconds (one scalar reaches the driver)."""
    row = df.agg(F.max(F.unix_micros(F.col(col))).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def window_from_data(df: DataFrame, col: str = "ts") -> ForecastWindow:
    """The standard window: ``as_of`` is the latest stored time, never the clock."""
    latest = latest_micros(df, col)
    if latest is None:
        raise ValueError("cannot place a forecast window on an empty table")
    return forecast_window(latest)


def slot_sequence(w: ForecastWindow, first_us: int, last_us: int) -> Column:
    """Array of every slot time from ``first_us`` to ``last_us`` inclusive."""
    if last_us < first_us or (last_us - first_us) % w.step_us or first_us % SLOT_MICROS:
        raise ValueError("grid bounds must be aligned and in order")
    return F.sequence(
        micros_lit(first_us), micros_lit(last_us), F.expr(f"INTERVAL {w.step_minutes} MINUTES")
    )

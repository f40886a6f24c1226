"""History operators: rebasing a seed onto the present and seasonal lookups.

A seed is shifted by one offset per table (not per region), so that its
latest time lands on a target; a region whose seed ends early also ends
early after the shift. A seasonal lookup reads, for each target time, the
profile row with the month, day and time of day of the target plus one day,
except that a target on 29 February reads 29 February itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.noise import jitter, uniform
from gridcast.functions.timecols import calendar_key, micros_lit
from gridcast.functions.window import latest_micros
from gridcast.operators.keys import RepeatedKeyError, repeated_keys


def rebase_offset_micros(df: DataFrame, target_us: int, ts: str = "ts") -> int | None:
    """``target - latest ts of the whole table`` in microseconds (None if empty)."""
    latest = latest_micros(df, ts)
    return None if latest is None else target_us - latest


def rebase_series(df: DataFrame, offset_us: int, ts: str = "ts") -> DataFrame:
    """Shift every row's time by the same offset."""
    return df.withColumn(ts, F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(int(offset_us))))


def lookup_key(target: str = "ts", day_offset: int = 1):
    """The profile key a target reads: its own on 29 February, else that of ``day_offset`` days later."""
    t = F.col(target)
    leap_day = (F.month(t) == 2) & (F.dayofmonth(t) == 29)
    shifted = F.timestamp_add("DAY", F.lit(day_offset), t)
    return F.when(leap_day, calendar_key(t)).otherwise(calendar_key(shifted))


def seasonal_lookup(
    targets: DataFrame, profile: DataFrame, value: str = "load", day_offset: int = 1
) -> DataFrame:
    """For each (region, target ts), the profile value of the matching calendar key.

    Output: region, ts (the target), value, profile_ts. No match, no row. A
    profile holding a key twice for a region (a multi-year profile) is rejected.
    """
    keyed = profile.select(
        "region", calendar_key("ts").alias("_key"), F.col("ts").alias("profile_ts"), value
    )
    if repeated_keys(keyed, ["region", "_key"]).limit(1).count():
        raise RepeatedKeyError("the profile holds a month, day and time of day twice for a region")
    wanted = targets.select("region", "ts", lookup_key("ts", day_offset).alias("_key"))
    return wanted.join(keyed, ["region", "_key"], "inner").select("region", "ts", value, "profile_ts")


def with_jitter(df: DataFrame, value: str, out: str, seed: int = 0) -> DataFrame:
    """Add ``out`` = the value perturbed by a repeatable factor drawn from (seed, region, ts)."""
    return df.withColumn(out, jitter(F.col(value), uniform(seed, "region", F.unix_micros("ts"))))


def target_slots(regions: DataFrame, first_us: int, last_us: int, step_minutes: int = 15) -> DataFrame:
    """Every ``step_minutes`` slot from ``first_us`` to ``last_us`` for each region."""
    seq = F.sequence(micros_lit(first_us), micros_lit(last_us), F.expr(f"INTERVAL {step_minutes} MINUTES"))
    return regions.select("region", F.explode(seq).alias("ts"))

"""The two historical seed files: tab-separated text, no header, empty field = NULL.

``load_history.tsv`` holds ``ts, region, load`` and ``weather_history.tsv``
holds ``ts, region, temperature, flag``; ``ts`` is ``yyyy-MM-dd HH:mm:ss``
UTC. A line is well formed when it has exactly the file's fields, a valid
time, a number with a dot (or nothing) as value and, for weather, an integer
flag. Every line sharing its ``(ts, region)`` with another well-formed line is
rejected as a repeated key, as is every malformed line; the seed table keeps
each key once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timecols import parse_timestamp_text

LOAD_FILE = "load_history.tsv"
WEATHER_FILE = "weather_history.tsv"

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class SeedFormat:
    file_name: str
    value: str
    with_flag: bool

    @property
    def n_fields(self) -> int:
        return 4 if self.with_flag else 3


LOAD_SEED = SeedFormat(LOAD_FILE, "load", with_flag=False)
WEATHER_SEED = SeedFormat(WEATHER_FILE, "temperature", with_flag=True)


def read_seed_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw seed files as (line_id, file_name, line): one row per text line.

    ``line_id`` grows with the line's position in its file.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def _number(field: Column) -> tuple[Column, Column]:
    """(is_ok, value) for a field that is empty (NULL) or a number with a dot."""
    number = field.rlike(NUMBER)
    return (field == "") | number, F.when(number, field.cast("double"))


def classify_lines(lines: DataFrame, fmt: SeedFormat) -> DataFrame:
    """Parse every non-empty line of one file: line_id, ts, region, value[, flag], well_formed."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    own = lines.where(F.col("file_name") == fmt.file_name).select("line_id", text.alias("text"))
    own = own.where(F.col("text") != "")
    parts = F.split(F.col("text"), "\t", -1)
    staged = own.select("line_id", parts.alias("f"))

    def field(i: int) -> Column:
        return F.get(F.col("f"), F.lit(i))

    ts = parse_timestamp_text(field(0))
    value_ok, value = _number(field(2))
    ok = (F.size("f") == fmt.n_fields) & ts.isNotNull() & value_ok
    cols = [
        "line_id",
        ts.alias("ts"),
        field(1).alias("region"),
        value.alias(fmt.value),
    ]
    if fmt.with_flag:
        flag_text = field(3)
        flag = F.when(flag_text.rlike(INTEGER), flag_text.try_cast("int"))
        ok = ok & flag.isNotNull()
        cols.append(flag.alias("flag"))
    return staged.select(*cols, F.coalesce(ok, F.lit(False)).alias("well_formed"))


def parse_seed(lines: DataFrame, fmt: SeedFormat) -> tuple[DataFrame, DataFrame]:
    """(seed rows, quarantine) of one seed file.

    Seed rows: ts, region, value[, flag], line_id, one per key. Quarantine:
    line_id, reason (``malformed`` or ``duplicate_key``).
    """
    classified = classify_lines(lines, fmt)
    good = classified.where(F.col("well_formed"))
    value_cols = [fmt.value] + (["flag"] if fmt.with_flag else [])
    per_key = good.groupBy("ts", "region").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(c).alias(c) for c in value_cols],
        F.max("line_id").alias("line_id"),
    )
    seed = per_key.where(F.col("_n") == 1).select("ts", "region", *value_cols, "line_id")
    # Adaptive execution picks a broadcast for this semi join when the repeated keys are few.
    repeated = per_key.where(F.col("_n") > 1).select("ts", "region")
    quarantine = classified.where(~F.col("well_formed")).select("line_id", F.lit("malformed").alias("reason")).unionByName(
        good.join(repeated, ["ts", "region"], "left_semi").select(
            "line_id", F.lit("duplicate_key").alias("reason")
        )
    )
    return seed, quarantine


def seed_key_violations(lines: DataFrame, fmt: SeedFormat) -> DataFrame:
    """Keys on two or more well-formed lines of one file: file_name, ts, region,
    n_lines, first_line_id, last_line_id."""
    good = classify_lines(lines, fmt).where(F.col("well_formed"))
    return (
        good.groupBy("ts", "region")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("n_lines") >= 2)
        .select(F.lit(fmt.file_name).alias("file_name"), "ts", "region", "n_lines", "first_line_id", "last_line_id")
    )

"""Document quality: fixed base rules, and cutoffs whose false rejections are bounded.

Each measure of MEASURES grows as a text gets worse, and has a cutoff for every level of
strictness. A document's score is the number of levels, from the strictest on, at which
some measure rejects it. For every language, labelled documents decide which scores may
be rejected: a level is certified if an exact binomial test shows that its verdict, over
all measures together, rejects at most MAX_FALSE_REJECTION of the good documents, and the
strictest certified one applies. The error level is divided by the number of languages;
levels are nested, so that testing them from lenient to strict needs no further
correction. A language with too few labelled documents gets no cutoff, and its documents
are held to the base rules alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "A-ZÀ-ÖØ-Þ"

# Measure: its cutoffs, one for each level, from strict to lenient.
MEASURES = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 2.0),
    "capital_share": (0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 0.9),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9, 0.95),
    "characters_per_word": (8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 40.0, 80.0),
}


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def words_of(text: Column) -> Column:
    """The runs of characters that are not ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _counted(docs: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The counts, the words and the stratum of each document, with its `carried` columns in `doc`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select(
            F.struct(*carried).alias("doc"),
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("stratum"),
            words_of(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            _count_of(text, SYMBOLS).alias("n_symbols"),
            _count_of(text, CAPITALS).alias("n_capitals"),
        )
        .select(
            "doc",
            "doc_id",
            "stratum",
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_capitals",
        )
    )


def _score() -> Column:
    """How many levels reject a document."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "symbols_per_word": F.col("n_symbols") / words,
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "characters_per_word": F.col("word_chars") / words,
    }
    exceeded = lambda name: sum((measures[name] > cutoff).cast("int") for cutoff in MEASURES[name])
    return F.greatest(*map(exceeded, MEASURES))


def _with_repeats(counted: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside three-word windows that the text holds twice or more."""
    # A text of fewer words has one window, which can't repeat.
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    # Only texts with a repeated window, which a set of the hashes shows, need theirs sorted.
    windows = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))),
    )
    repeated = F.filter(
        "windows",
        lambda x, i: (x["hash"] == F.get("windows", i - 1)["hash"]) | (x["hash"] == F.get("windows", i + 1)["hash"]),
    )
    covered = F.flatten(F.transform("repeated", lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return (
        counted.withColumn("hashes", hashes)
        .drop("words")
        .withColumn("windows", windows)
        .drop("hashes")
        .withColumn("repeated", repeated)
        .drop("windows")
        .withColumn(
            "n_repeat_words",
            F.when(F.col("repeated").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long"),
        )
        .drop("repeated")
    )


def log_binomial_tail(rejected: str, good: str, rate: float) -> Column:
    """Logarithm of the chance of at most `rejected` successes in `good` trials at `rate`."""
    start = f"{good} * ln(1 - {rate}D)"
    term = f"(sum.term + ln(({good} - i + 1) / i) + ln({rate}D / (1 - {rate}D)))"
    return F.expr(
        f"""aggregate(
            filter(sequence(0L, {rejected}), i -> i > 0),
            named_struct('term', {start}, 'total', {start}),
            (sum, i) -> named_struct(
                'term', {term},
                'total', greatest(sum.total, {term}) + log1p(exp(-abs(sum.total - {term})))),
            sum -> sum.total)"""
    )


def certified_scores(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(stratum, allowed): per language, the highest score that the strictest certified level keeps.

    Languages without a certified level are left out. `measured` has doc_id, stratum and
    score, `labels` has doc_id and quality (1 good); a document with several labels is
    good only if all of them say so.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    levels = F.sequence(F.lit(0), F.lit(max(map(len, MEASURES.values())) - 1))
    counts = (
        measured.join(good, "doc_id")
        .select("stratum", "score", F.explode(levels).alias("allowed"))
        .groupBy("stratum", "allowed")
        .agg(F.count("*").alias("n_good"), F.count_if(F.col("score") > F.col("allowed")).alias("n_rejected"))
    )
    counts = stored(counts, "level-trials")
    error = counts.agg((F.log(F.lit(ERROR_LEVEL)) - F.log(F.count_distinct("stratum"))).alias("log_error"))
    return (
        counts.where(F.col("n_rejected") <= F.col("n_good") * MAX_FALSE_REJECTION)
        .crossJoin(error)  # one row
        .where(log_binomial_tail("n_rejected", "n_good", MAX_FALSE_REJECTION) <= F.col("log_error"))
        .groupBy("stratum")
        .agg(F.min("allowed").alias("allowed"))
    )


def judge(docs: DataFrame, labels: DataFrame, carried: Sequence[str] | None = None) -> DataFrame:
    """The quality verdict on every document.

    `docs` needs doc_id, text and lang. Returns (doc, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept); `doc` is a struct of the document's
    columns, of all or of those `carried`, so that none can clash. A null text counts as
    empty and fails the base rules; documents without a language form a language of their own.

    Texts are measured once; the scores are written, and give both cutoffs and verdicts.
    """
    measured = (
        _with_repeats(_counted(docs, carried or docs.columns))
        .withColumn("score", _score())
        .drop("n_lines", "n_capitals")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )
    measured = stored(measured, "quality-measures")
    allowed = stored(certified_scores(measured, labels), "certified-scores")
    over = F.coalesce(F.col("score") > F.col("allowed"), F.lit(False))
    return measured.join(allowed, "stratum", "left").select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs, read_table(spark, data_dir, "labels"), ["doc_id"]).select("doc.doc_id", "*").drop("doc")

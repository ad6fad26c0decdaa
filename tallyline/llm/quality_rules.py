"""Quality rules: a table of thresholds compiled into one Spark projection.

Measures are column expressions over the document's words, lines and characters. Each rule
bounds one measure, and all rules together become a single boolean column, so a change of
the table changes the filter without new code and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import read_table, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as was by be are at this from or "
    "le la les de des du un une et en que qui dans pour par sur est au "
    "der die das und ist nicht von zu mit den dem im ein eine auf sich "
    "el los las del y se con para por una es no lo su al como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if low <= numerator / denominator <= high; with denominator 0 it fails.

    Bounds hold to whole percents, so that they compare exactly.
    """

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("words", "n_words", "one", low=20),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.3),
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _count(column: Column) -> Column:
    return column.cast("long")


def _repeated_words(ordered: Column) -> Column:
    """Words inside a window found twice or more, from (hash, position) pairs in order."""
    twice = F.filter(
        ordered,
        lambda x, k: (x["hash"] == F.get(ordered, k + 1)["hash"]) | (x["hash"] == F.get(ordered, k - 1)["hash"]),
    )
    # Windows overlap: each adds the words beyond the one before it.
    return F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with a struct column ``measures`` of the counts that rules use.

    A null text has no words and no lines; all its counts are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    staged = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+", -1)).alias("words"),
        lines.alias("lines"),
        F.length(F.translate(body, SPACES, "")).alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
    )
    last = F.size("words") - (REPEAT_WINDOW - 1)
    hashed = staged.withColumn("windows", F.when(last > 0, F.transform(
        F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice("words", at, REPEAT_WINDOW))
    )))
    repeated = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda x, at: F.struct(x.alias("hash"), at.alias("at")))),
    ))
    return repeated.select("row.*", F.struct(
        F.lit(1).cast("long").alias("one"),
        _count(F.size("words")).alias("n_words"),
        _count(F.col("word_chars")).alias("word_chars"),
        _count(F.col("n_symbols")).alias("n_symbols"),
        _count(F.size("lines")).alias("n_lines"),
        _count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _count(F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))).alias("n_stop_words"),
        _count(F.coalesce(_repeated_words(F.col("ordered")), F.lit(0))).alias("n_repeat_words"),
    ).alias("measures"))


def passes(rules: tuple[Rule, ...] = RULES, measures: str = "measures") -> Column:
    """The rule table as one boolean expression over the measures."""

    def one(rule: Rule) -> Column:
        top, bottom = F.col(f"{measures}.{rule.numerator}"), F.col(f"{measures}.{rule.denominator}")
        held = (bottom > 0) & (100 * top >= round(100 * rule.low) * bottom)
        return held if rule.high == float("inf") else held & (100 * top <= round(100 * rule.high) * bottom)

    return reduce(and_, map(one, rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows that pass every rule, with the columns they came with."""
    measured = measure(docs, text)
    # Stored before the filter, which Spark would otherwise move below the measures, where it
    # would compute them anew for each word.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = stored(measured.select(row, passes(rules).alias("good")))
    return judged.where("good").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = measure(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("measures.n_words") < 20) | (
        100 * F.col("measures.n_repeat_words") > 30 * F.col("measures.n_words")
    )
    return docs.select(
        "doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & passes()).alias("kept"),
    )

"""Threads from messages that quote each other, with DataFrame functions only.

A message's lines are grouped into passages by their quote level (the number of ``>`` marks).
Quoted passages and their lines are normalised and hashed, and joined to the messages of the same
conversation that said them first, so a quote of some lines finds its original too. The nearest
level that finds any gives the message replied to: the one that said most of what is quoted there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import stored

#: Quote marks at the start of a line, each with one space at most.
MARKS = r"^(?:> ?)+"


def _normal(passage: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(passage), r"\s+", " "))


def passages(messages: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``said``: its passages (level, passage) in order, level 0 for its own words."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n", -1)
    parsed = messages.withColumn("said", F.transform(lines, lambda x: F.struct(
        F.length(F.translate(F.regexp_extract(x, MARKS, 0), " ", "")).alias("level"),
        F.regexp_replace(x, MARKS, "").alias("line"),
    )))
    # Where the level differs from the line before, a passage begins.
    begun = parsed.withColumn("begin", F.filter(
        F.sequence(F.lit(1), F.size("said")),
        lambda at: (at == 1) | (F.get("said", at - 1)["level"] != F.get("said", at - 2)["level"]),
    ))
    return begun.withColumn("said", F.transform("begin", lambda at, k: F.struct(
        F.get("said", at - 1)["level"].alias("level"),
        F.array_join(F.transform(
            F.slice("said", at, F.coalesce(F.get("begin", k + 1), F.size("said") + 1) - at), lambda x: x["line"]
        ), "\n").alias("passage"),
    ))).drop("begin")


def _phrases(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, id, level, hash, n): passages and their lines, and how often each is there.

    A message's own words are counted together, quoted ones by passage.
    """
    said = messages.select("conv_id", "turn", "id", F.posexplode("said").alias("at", "p")).select(
        "conv_id", "turn", "id", "p.level", F.when(F.col("p.level") > 0, F.col("at")).alias("at"),
        F.explode(F.when(F.contains("p.passage", F.lit("\n")), F.concat(F.array("p.passage"), F.split("p.passage", "\n")))
                  .otherwise(F.array("p.passage"))).alias("phrase"),
    ).withColumn("phrase", _normal(F.col("phrase"))).where("phrase <> ''")
    return said.groupBy("conv_id", "turn", "id", "level", "at", F.xxhash64("phrase").alias("hash")).agg(
        F.count("*").alias("n")
    ).drop("at")


def _replies(messages: DataFrame) -> DataFrame:
    """(conv_id, id, parent): the message that each reply quotes at its nearest known level."""
    phrases = stored(_phrases(messages))
    # Who says a phrase three times has also said it once and twice.
    own = phrases.where("level = 0").withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    quoted = phrases.where("level > 0").distinct()
    # A message without a turn can't have been before any other.
    first = own.where(F.col("turn").isNotNull()).groupBy("conv_id", "hash", "n").agg(F.min(F.struct("turn", "id")).alias("original"))
    found = stored(
        quoted.join(first, ["conv_id", "hash", "n"]).where("original.turn < turn")
        .groupBy("conv_id", "id", "level", "original").agg(F.count("*").alias("matches"))
    )
    level = found.groupBy("conv_id", "id").agg(F.min("level").alias("level"))
    near = stored(found.join(level, ["conv_id", "id", "level"]))
    several = near.groupBy("conv_id", "id").count().where("count > 1").select("conv_id", "id")
    # Others may have said some of an original's phrases before it, so each candidate's own phrases count.
    asked = near.join(several, ["conv_id", "id"], "left_semi").select("conv_id", "id", "level", "original")
    said = own.select("conv_id", F.col("id").alias("by"), "hash", "n")
    counted = (
        asked.join(quoted.drop("turn"), ["conv_id", "id", "level"]).withColumn("by", F.col("original.id"))
        .join(said, ["conv_id", "by", "hash", "n"]).groupBy("conv_id", "id", "level", "original").agg(F.count("*").alias("matches"))
    )
    best = F.max(F.struct("matches", F.col("original.turn").alias("turn"), F.col("original.id").alias("parent")))
    single = near.join(several, ["conv_id", "id"], "left_anti")
    return single.unionByName(counted).groupBy("conv_id", "id").agg(best["parent"].alias("parent"))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, ordered into threads of replies.

    Takes conv_id, turn, role and text. Returns these with ``thread``, the turn of the message
    that began the thread, and ``depth``, the number of replies from there. Sorting by conv_id,
    thread and turn puts every reply after what it answers; no conversation is gathered in one
    row or task. Exact repeats of a row count once, and every other message comes out. A null text
    is empty; a message without a turn or without a conversation answers nothing and begins its
    own thread.
    """
    own = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    own = stored(passages(own.withColumn("id", F.xxhash64("conv_id", "turn", "role", "text"))))
    clean = F.btrim(F.array_join(F.transform(F.filter("said", lambda p: p["level"] == 0), lambda p: p["passage"]), "\n"), F.lit(" \r\n"))
    links = stored(own.join(_replies(own), ["conv_id", "id"], "left").select(
        "conv_id", "id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth")
    ))
    while True:
        # Each round doubles the number of replies that a link spans.
        above = links.select("conv_id", F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        longer = stored(links.join(above, ["conv_id", "top"]).select(
            "conv_id", "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved"),
        ))
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    begun = own.select("conv_id", F.col("id").alias("top"), F.col("turn").alias("thread"))
    places = links.join(begun, ["conv_id", "top"]).select("conv_id", "id", "thread", "depth")
    # Texts are shuffled once, when all else about a message is known.
    return own.select("conv_id", "turn", "role", clean.alias("text"), "id").join(places, ["conv_id", "id"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "role", "text"
    )

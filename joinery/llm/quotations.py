"""Reply structure of conversations, from the passages that messages quote.

A quoted line begins with one '>' for each level, spaces between them allowed.  Lines of one
level that follow each other are a passage.  Mail programs wrap quotes anew, so a passage is
read as running text and cut into sentences; its lines count as well, for quotes of a single
line.  Sentences and lines are normalised, hashed and joined to the message of the same
conversation that first wrote them.  A message answers the one that most of its quotes of the
lowest level come from.  Only built-in SQL functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.llm.rows import keeps_columns
from joinery.session import new_run_folder

QUOTE = r"^(?:\x20{0,3}>)+\x20?"
# Lines that introduce a quote: "On Monday Ann wrote:" in English, German, French and Spanish.
INTRODUCTION = r"(?i)^.{0,200}\b(wrote|schrieb|a écrit|escribió)[^:]{0,100}:\s*$"

PARTED = "\x01"      # stands where a passage is interrupted
SENTENCE_END = r"[.!?:;]+(?=\s|$)|\x01"


def _lines(text: Column) -> Column:
    """Each line with its quote level and what follows the marks."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE, 0)
        return F.struct(F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        line.substr(F.char_length(marks) + 1, F.char_length(line)).alias("text"))
    return F.transform(F.split(text, "\r?\n", -1), parsed)


def _without_quotes(lines: Column) -> Column:
    def own(line: Column, i: Column) -> Column:
        introduces = line["text"].rlike(INTRODUCTION) & F.coalesce(F.get(lines, i + 1)["level"] > 0, F.lit(False))
        return (line["level"] == 0) & ~introduces
    return F.trim(F.array_join(F.transform(F.filter(lines, own), lambda x: x["text"]), "\n"), F.lit(" \n"))


def _passages(lines: Column) -> Column:
    """The sentences and lines of each level's passages, with the level."""
    def of_level(level: Column) -> Column:
        own = F.filter(lines, lambda x: x["level"] == level)
        running = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise(PARTED)), " ")
        parts = F.concat(F.split(running, SENTENCE_END), F.transform(own, lambda x: x["text"]))
        plain = F.transform(parts, lambda x: F.trim(F.lower(F.regexp_replace(x, r"[^\p{L}\p{N}]+", " "))))
        return F.transform(F.array_distinct(plain), lambda x: F.struct(level.alias("level"), x.alias("text")))
    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), of_level))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """Each quoted sentence or line that another message wrote: ``conv_id``, ``turn``, ``level`` and ``source``, the turn that wrote it first."""
    parts = messages.where("turn is not null").select("conv_id", "turn", _lines(F.col("text")).alias("lines"))
    parts = parts.select("conv_id", "turn", F.explode(_passages(F.col("lines"))).alias("part")).where("part.text != ''")
    parts = parts.select("conv_id", "turn", "part.level", F.xxhash64("part.text").alias("passage"))
    written = parts.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    return parts.where("level > 0").join(written, ["conv_id", "passage"]).where("source < turn").select("conv_id", "turn", "level", "source")


def _threads(answers: DataFrame, folder: str) -> DataFrame:
    """Follow answers up to the message that answers none: ``thread`` is its turn, ``depth`` the
    answers between.  Every round doubles the distance that is known."""
    spark, turn = answers.sparkSession, 0
    known = answers.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    while True:
        known.write.parquet(f"{folder}/{turn}")
        known = spark.read.schema(known.schema).parquet(f"{folder}/{turn}")
        above = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        if known.join(above, ["conv_id", "thread"], "left_semi").isEmpty():
            return known
        known = known.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        turn += 1


@keeps_columns
def link_replies(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, with their place in the reply structure.

    ``messages`` has ``conv_id``, ``turn`` and ``text``.  Added are ``reply_to``, the turn that the
    message answers (NULL if it quotes no earlier message), ``thread``, the turn at the top of
    that chain of answers, and ``depth``, the answers between them; input columns of these
    names are replaced.  Ordered by conv_id, thread and turn, every message follows the one it
    answers.  Rows that share conversation and turn are one message.  Messages with a NULL
    conversation or turn are linked to none; a NULL text stays NULL.
    """
    messages = messages.drop("reply_to", "thread", "depth")
    votes = quoted_passages(messages).groupBy("conv_id", "turn", "level", "source").count()
    answers = votes.groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "count", "source")).alias("reply_to"))
    threads = _threads(answers, new_run_folder(messages.sparkSession, "quotations"))
    rest = [F.col(f"`{c}`") for c in messages.columns if c != "text"]
    parsed = messages.select(*rest, _lines(F.col("text")).alias("_lines"))
    linked = parsed.select(*rest, _without_quotes(F.col("_lines")).alias("text")).join(threads, ["conv_id", "turn"], "left")
    return linked.select(*[F.col(f"`{c}`") for c in messages.columns], "reply_to", F.coalesce("thread", "turn").alias("thread"),
                         F.coalesce("depth", F.lit(0)).alias("depth"))

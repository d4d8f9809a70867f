"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers behind ``>`` signs, one more for every level. Stripped of one
level, a full quotation is the text of the message answered, quotations included, so the hash of
the normalised passage finds it. Where only parts are quoted, single lines that just one message
wrote vote for it. The links give every message its conversation and its place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfline.llm.storage import saved

QUOTE = r"^(?:\s*>)+"


def _normal(lines: str, drop: int) -> Column:
    """Hash of lines in lower case, without ``drop`` levels of quotation, extra space or blanks."""
    return F.expr(f"""
        xxhash64(array_join(filter(transform({lines}, l ->
            concat(repeat('>', l.level - {drop}), ' ', l.body)), x -> x RLIKE '[^> ]'), '\n'))""")


def parsed(messages: DataFrame) -> DataFrame:
    """What is compared of every message: hashes of its lines, and the text without quoted ones.

    ``whole`` stands for all lines and ``answers`` for the quoted ones without one level (NULL without any);
    ``wrote`` and ``cited`` have a hash for every line of its own and every line quoted directly.
    """
    text = F.coalesce("text", F.lit(""))
    # Letters and spaces are made alike in the whole text at once, so that little is left to do per line.
    alike = F.regexp_replace(F.regexp_replace(F.lower(text), r"\r?\n", "\n"), r"[\s&&[^\n]]+", " ")
    marks = F.transform(F.split(alike, "\n"), lambda line: F.struct(
        line.alias("line"), F.length(F.regexp_extract(line, QUOTE, 0)).alias("quoted")))
    lines = F.transform(marks, lambda mark: F.struct(
        F.length(F.replace(F.substring(mark["line"], F.lit(1), mark["quoted"]), F.lit(" "), F.lit(""))).alias("level"),
        F.trim(F.substring(mark["line"], mark["quoted"] + 1, F.length(mark["line"]))).alias("body")))
    own = F.array_join(F.filter(F.split(text, r"\r?\n"), lambda line: ~line.rlike(r"^\s*>")), "\n")
    at_level = "array_distinct(transform(filter(lines, l -> l.level = {} AND l.body <> ''), l -> xxhash64(l.body)))"
    return messages.withColumn("lines", lines) \
        .withColumn("quoted", F.expr("filter(lines, l -> l.level > 0)")).select(
            "message_id", "role",
            F.when(F.col("text").isNotNull(), F.regexp_replace(own, r"^\s+|\s+$", "")).alias("text"),
            F.expr("exists(lines, l -> l.body <> '')").alias("has_text"), _normal("lines", 0).alias("whole"),
            F.when(F.size("quoted") > 0, _normal("quoted", 1)).alias("answers"),
            F.expr(at_level.format(0)).alias("wrote"), F.expr(at_level.format(1)).alias("cited"))


def _latest_before(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """(message_id, full) of replies: the latest earlier message with the same ``whole``.

    Rows are dealt out by text and id together, so a text that very many messages have is spread
    over several parts. What a part needs from those before it is one row per text and part.
    """
    rows = replies.withColumn("found", F.lit(None).cast("long")).unionByName(
        messages.withColumn("found", F.col("message_id")))
    rows = saved(rows.repartitionByRange("whole", "message_id")
                 .withColumn("part", F.spark_partition_id()), "quoted_texts")
    # A message does not answer itself: at the same id the reply comes first.
    within = Window.partitionBy("whole", "part").orderBy("message_id", F.col("found").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("whole").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("whole", "part").agg(F.max("found").alias("last")) \
        .withColumn("before", F.max("last").over(earlier)).where("before IS NOT NULL").drop("last")
    return rows.withColumn("latest", F.last("found", ignorenulls=True).over(within)).where("found IS NULL") \
        .join(before, ["whole", "part"], "left") \
        .select("message_id", F.coalesce("latest", "before").alias("full")).where("full IS NOT NULL")


def parents(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one, that is, one with a
    smaller id. Takes :func:`parsed` messages. Of several messages with the quoted text the latest
    before the reply is taken."""
    keys = messages.where("has_text")
    replies = keys.where("answers IS NOT NULL")
    full = _latest_before(replies.select("message_id", F.col("answers").alias("whole")),
                          keys.select("message_id", "whole"))
    # A line that several messages wrote does not tell which of them is meant.
    owned = keys.select("message_id", F.explode("wrote").alias("line")).groupBy("line") \
        .agg(F.min("message_id").alias("owner"), F.max("message_id").alias("other")) \
        .where("owner = other").select("line", "owner")
    votes = replies.select("message_id", F.explode("cited").alias("line")).join(owned, "line") \
        .where("owner < message_id").groupBy("message_id", "owner").count() \
        .groupBy("message_id").agg(F.max_by("owner", F.struct("count", "owner")).alias("voted"))
    return replies.select("message_id").join(full, "message_id", "left").join(votes, "message_id", "left") \
        .select("message_id", F.coalesce("full", "voted").alias("parent_id")).where("parent_id IS NOT NULL")


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, role, text) of every message.

    ``messages`` has message_id (long, growing with time), role and text. ``conversation_id`` is
    the message that started the conversation and ``turn`` the number of replies from there to
    this one, so ordering by ``turn`` puts every reply after what it answers; a message with
    several replies starts several branches. ``text`` is the message without quoted lines and
    outer white space. Messages that quote nothing known are conversations of their own, so are
    NULL and empty ones. Of rows with the same id the smallest text counts; rows without an id are
    left out, other columns are ignored.
    """
    messages = messages.where("message_id IS NOT NULL").groupBy(F.col("message_id").cast("long").alias("message_id")) \
        .agg(F.min(F.struct("text", "role")).alias("first")).select("message_id", "first.*")
    messages = saved(parsed(messages), "parsed_messages")
    links = parents(messages)
    texts = messages.select("message_id", "role", "text")
    # Each round doubles the number of replies that a row looks back over.
    back = saved(texts.select("message_id").join(links, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("origin"),
        F.col("parent_id").isNotNull().cast("int").alias("turn")), "reply_links")
    while True:
        earlier = back.select(F.col("message_id").alias("at"), F.col("origin").alias("before"),
                              F.col("turn").alias("more"))
        further = saved(back.join(earlier, F.col("origin") == F.col("at")).select(
            "message_id", "parent_id", F.col("before").alias("origin"),
            (F.col("turn") + F.col("more")).alias("turn"), (F.col("more") > 0).alias("moved")), "reply_links")
        back = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return texts.join(back, "message_id").select(
        F.col("origin").alias("conversation_id"), "turn", "message_id", "parent_id", "role", "text")

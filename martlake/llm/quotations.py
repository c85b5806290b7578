"""Conversations rebuilt from messages that quote each other, in built-in functions only.

Replies repeat what they answer behind ``>`` marks, one per level.  Each quoted line and
paragraph is normalised, hashed and joined to the first message that wrote it in answer to
the same paragraph, as the next quote level shows; a paragraph is found wherever a mail
program has broken its lines; the message with most of the text quoted at the
lowest level is the one answered.  Following these
links gives whole conversations, whose messages then need no quotes any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.keys import number_rows
from martlake.session import materialize

_MARKS = r"^(?:\s*>)+"
_ATTRIBUTION = r"(?i)^\s*(?:\S.{0,200})?\bwrote:\s*$"
_ATTRIBUTION_START = r"(?i)^\s*on\s.{0,200}$"


def quote_lines(text: Column) -> Column:
    """Lines of a message as an array of ``level`` (0: written by the sender) and ``line`` without marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", "")).alias("level"),
        F.regexp_replace(line, _MARKS + r"\s?", "").alias("line")))


def paragraph_starts(lines: Column) -> Column:
    """Positions of the lines that begin a paragraph: after an empty line or another quote level."""
    empty = lambda x: F.trim(x["line"]) == ""
    before = lambda i: F.get(lines, i - 1)
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (
        F.get(lines, i)["level"] != before(i)["level"]) | empty(F.get(lines, i)) | empty(before(i)))


def joined_paragraphs(lines: Column, starts: Column) -> Column:
    """Paragraphs as ``level`` and ``line``, with their lines joined by spaces."""
    end = lambda k: F.coalesce(F.get(starts, k + 1), F.size(lines))
    return F.transform(starts, lambda start, k: F.struct(
        F.get(lines, start)["level"].alias("level"),
        F.array_join(F.transform(F.slice(lines, start + 1, end(k) - start), lambda x: x["line"]), " ").alias("line")))


def own_text(lines: Column) -> Column:
    """What the sender wrote: no quotes and no "... wrote:" before them, be it on one line or two."""
    quoted = lambda i: F.coalesce(F.get(lines, i)["level"] > 0, F.lit(False))
    ends = lambda i: F.coalesce(F.get(lines, i)["line"].rlike(_ATTRIBUTION), F.lit(False)) & quoted(i + 1)
    kept = F.filter(lines, lambda x, i: (x["level"] == 0) & ~ends(i) & ~(
        x["line"].rlike(_ATTRIBUTION_START) & ~quoted(i + 1) & ends(i + 1)))
    return F.trim(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"), F.lit(" \n\r\t"))


def _passage(line: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(F.trim(line), r"\s+", " ")))


def _first_paragraphs(lines: Column) -> Column:
    """Map from each quote level of a message to its first paragraph, as a passage."""
    telling = lambda level: lambda x: (x["level"] == level) & (F.trim(x["line"]) != "") & ~x["line"].rlike(_ATTRIBUTION)
    levels = F.array_distinct(F.transform(F.filter(lines, lambda x: x["level"] > 0), lambda x: x["level"]))
    return F.map_from_entries(F.transform(levels, lambda level: F.struct(
        level.alias("level"), _passage(F.coalesce(F.get(F.filter(lines, telling(level)), 0)["line"], F.lit(""))).alias("passage"))))


def answered_messages(messages: DataFrame) -> DataFrame:
    """``message_id`` and the ``parent_id`` it answers, for messages that quote one sent before them.

    Of several messages that wrote a passage, the first one that quotes what is quoted
    below the passage is taken, or else the first of all.
    """
    passages = F.array_union("lines", "paragraphs")  # a paragraph of one line is the same passage
    lines = messages.select("message_id", "sent", _first_paragraphs(F.col("paragraphs")).alias("firsts"), F.explode(passages).alias("l")).where(
        F.trim("l.line") != "").select(
        "message_id", "sent", F.col("l.level").alias("level"), _passage(F.col("l.line")).alias("passage"), F.length("l.line").alias("size"),
        F.coalesce(F.try_element_at("firsts", F.col("l.level") + 1), F.lit(0)).alias("below"))
    moment = F.struct("sent", "message_id")
    same = lines.where("level = 0").groupBy("passage", "below").agg(F.min(moment).alias("same"))
    first = same.groupBy("passage").agg(F.min("same").alias("first"))
    # A passage quoted at several places of a message counts once for each level.
    quoted = lines.where("level > 0").groupBy("message_id", "sent", "level", "passage", "below").agg(F.max("size").alias("size"))
    origin = F.when(F.col("same.sent") < F.col("sent"), F.col("same")).when(F.col("first.sent") < F.col("sent"), F.col("first"))
    votes = quoted.join(first, "passage").join(same, ["passage", "below"], "left").withColumn("origin", origin).where(
        "origin IS NOT NULL").groupBy("message_id", "level", "origin").agg(F.sum("size").alias("size"))
    closest = F.struct(F.col("level"), (-F.col("size")).alias("less"), F.col("origin"))
    return votes.groupBy("message_id").agg(F.min(closest).alias("best")).select("message_id", F.col("best.origin.message_id").alias("parent_id"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """The first message (``root``) above each ``message_id`` and the number of ``steps`` to it.

    Every round doubles the steps a message has looked up, until all have arrived.
    """
    ways = materialize(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("bigint").alias("steps"),
                                    F.lit(True).alias("moving")), "reply_links")
    while not ways.where("moving").isEmpty():
        above = ways.select(F.col("message_id").alias("root"), F.col("root").alias("_next"), F.col("steps").alias("_more"))
        moved = ways.where("moving").join(above, "root", "left").select(
            "message_id", F.coalesce("_next", "root").alias("root"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
            F.col("_next").isNotNull().alias("moving"))
        ways = materialize(ways.where("NOT moving").unionByName(moved), "reply_links")
    return ways.drop("moving")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (``message_id`` unique, ``sent`` orderable, ``text``), without quotes.

    One row per message: its conversation (the id of the first message), its place
    there from 1 in the order of sending, the message it answers, the number of
    replies above it, and its own text.  A message that quotes nothing known opens a
    conversation; null texts count as empty.  A passage written by several messages in
    answer to the same line belongs to the first.
    """
    parsed = messages.select("message_id", "sent", quote_lines(F.col("text")).alias("lines")).withColumn(
        "starts", paragraph_starts(F.col("lines")))
    parsed = materialize(parsed.withColumn("paragraphs", joined_paragraphs(F.col("lines"), F.col("starts"))).drop("starts"), "quote_lines")
    links = materialize(answered_messages(parsed), "answers")
    found = parsed.select("message_id", "sent", own_text(F.col("lines")).alias("text")).join(links, "message_id", "left").join(
        conversation_roots(links), "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "parent_id",
        F.coalesce("steps", F.lit(0)).alias("replies_above"), "sent", "text")
    numbered = number_rows(found, ["conversation_id", "sent", "message_id"], "place")
    first = numbered.groupBy("conversation_id").agg(F.min("place").alias("_first"))
    return numbered.join(first, "conversation_id").select(
        "conversation_id", (F.col("place") - F.col("_first") + 1).alias("place"), "message_id", "parent_id", "replies_above", "text")

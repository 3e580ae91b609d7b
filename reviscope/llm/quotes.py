"""Conversations from messages that quote each other.

A quoted passage, together with the quote nested below it, leads to the last earlier
message that holds both; where none does, its lines tell.  Each message answers the one
that it quotes at the lowest level, and answers of answers make up conversations, whose
turns carry no quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviscope.llm.shared import stored

#: Quote marks before a line.
MARKS = r"^(?:[ \t]*>)+"
#: A line that says who wrote what follows; it counts as one only if a deeper quote follows.
ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|schreibt|écrit|escribió|scritto|escreveu|schreef)\b.*:\s*$"


def level(line: Column) -> Column:
    """How many quote marks precede a line."""
    marks = F.regexp_extract(line, MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def without_attributions(lines: Column) -> Column:
    """Lines but for those that only name the writer of the quote right below them."""
    names = lambda line, i: line.rlike(ATTRIBUTION) & F.coalesce(level(F.get(lines, i + 1)) > level(line), F.lit(False))
    return F.filter(lines, lambda line, i: ~names(line, i))


def own_text(text: Column) -> Column:
    """A message without quoted lines and attributions."""
    return F.trim(F.array_join(F.filter(without_attributions(F.split(text, "\n")), lambda line: ~line.rlike(MARKS)), "\n"))


def passages(messages: DataFrame) -> DataFrame:
    """What each message writes (level 0) or quotes, as hashes that tell where a quote is from.

    ``rank`` 2 is all text of a level with the quote nested below it, 1 that text
    alone, 0 each of its lines.  Spacing, line ends, case and punctuation don't count.
    """
    plain = lambda line: F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"[^\p{L}\p{N}]+", " ")))
    lines = F.filter(F.transform(without_attributions(F.split("text", "\n")), lambda line:
                     F.struct(level(line).alias("level"), plain(line).alias("plain"))), lambda line: line["plain"] != "")
    levels = messages.select("id", lines.alias("lines")).select(
        "id", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
    at = lambda n: F.transform(F.filter("lines", lambda line: line["level"] == n), lambda line: line["plain"])
    own = levels.select("id", "level", at(F.col("level")).alias("own"),
                        F.array_join(at(F.col("level") + 1), " ").alias("nested"))
    key = lambda rank, text, *more: F.struct(F.lit(rank).alias("rank"), F.length(text).alias("size"), F.sha2(
        F.concat_ws("\n", F.lit(str(rank)), text, *more), 256).alias("hash"))
    whole = F.array_join("own", " ")
    return own.select("id", "level", F.explode(F.concat(
        F.array(key(2, whole, F.col("nested")), key(1, whole)),
        F.transform("own", lambda line: key(0, line)))).alias("key")).select("id", "level", "key.*").distinct()


def latest_writers(keys: DataFrame) -> DataFrame:
    """Each quoted hash with ``parent``, the last earlier message that wrote it, and how many wrote it.

    Rows are dealt by hash and id, so a hash that many messages share is spread over
    several parts; each part continues from the last writer of the parts before it.
    """
    dealt = stored(keys.withColumn("writer", F.when(F.col("level") == 0, F.col("id"))).repartitionByRange(
        "hash", "id").withColumn("part", F.spark_partition_id()), "passages")
    # A message's quotes come before what it writes, so that it never answers itself.
    earlier = Window.partitionBy("hash", "part").orderBy("id", F.col("level") == 0).rowsBetween(
        Window.unboundedPreceding, -1)
    parts = dealt.groupBy("hash", "part").agg(F.max("writer").alias("top"), F.count("writer").alias("n"))
    same = Window.partitionBy("hash")
    parts = parts.select("hash", "part", F.sum("n").over(same).alias("writers"), F.last("top", True).over(
        same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    return (dealt.withColumn("latest", F.last("writer", True).over(earlier)).filter("level > 0")
            .join(parts, ["hash", "part"]).withColumn("parent", F.coalesce("latest", "before"))
            .filter("parent IS NOT NULL"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``id`` and ``parent``, the earlier message that each message answers.

    Whole passages go before single lines, of which those that few messages wrote count most.
    """
    votes = latest_writers(passages(messages)).groupBy("id", "level", "rank", "parent").agg(
        F.sum(F.col("size") / F.col("writers")).alias("weight"))
    best = F.max_by("parent", F.struct(-F.col("level"), "rank", "weight", "parent"))
    return votes.groupBy("id").agg(best.alias("parent"))


def reply_roots(links: DataFrame) -> DataFrame:
    """``id``, ``parent``, the first message above it and how many replies lie between.

    Each round doubles the distance that every message looks up, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = stored(links, "replies")
    above = links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"))
    while True:
        above = stored(above, "above")
        higher = above.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = above.join(higher, "root", "left")
        if joined.filter("next IS NOT NULL").isEmpty():
            return above.join(links, "id")
        above = joined.select("id", F.coalesce("next", "root").alias("root"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def link_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message: its conversation, place in it and own text.

    Ids grow with time.  ``conversation_id`` is the id of the first message,
    ``depth`` the number of replies up to it, and ``parent_id`` the message answered.
    Rows are sorted so that a conversation is together and answers follow what they
    answer.  Messages that quote nothing known, or have no id, start a conversation
    of their own; null texts are empty; repeated rows are returned each time.
    """
    plain = messages.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    roots = reply_roots(reply_links(plain.filter("id IS NOT NULL")))
    return plain.join(roots, "id", "left").select(
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"),
        own_text(F.col("text")).alias("text")).orderBy("conversation_id", "message_id", "text")

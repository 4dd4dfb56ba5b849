"""Conversations from messages that quote each other.

Mail and forum replies carry earlier messages as lines with ``>`` marks, one for each
level. Lines of one level in a row are a passage. Replies often quote only parts of a
message, so passages, their paragraphs and their lines, without marks and white space,
are hashed and looked up among those that messages of the same thread wrote
themselves. The first message that wrote a part is its source. A reply answers the
source of most of the text that it quotes at its lowest level, the latest of equals,
and replies are then ordered into conversations without the quoted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import settled

_MARKS = r"^((?:\x20?>)*+)"
#: Words of a line that tells its source within a longer quote; a quote that is one line needs no number.
LINE_WORDS = 4


def _passages(text: Column) -> Column:
    """Passages of a text in order, each with its quote level and lines."""
    lines = F.transform(F.split(text, "\r?\n"), lambda line: F.struct(
        F.char_length(F.translate(F.regexp_extract(line, _MARKS, 1), " ", "")).alias("level"),
        F.regexp_replace(line, _MARKS + r"\x20?", "").alias("line"),
    ))

    def grouped(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        starts = F.filter(places, lambda n: (n == 0) | (F.get(lines, n)["level"] != F.get(lines, n - 1)["level"]))
        ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(lines)))
        return F.zip_with(starts, ends, lambda start, end: F.struct(
            F.get(lines, start)["level"].alias("level"), F.transform(F.slice(lines, start + 1, end - start), lambda line: line["line"]).alias("lines")
        ))

    return F.get(F.transform(F.array(lines), grouped), F.lit(0))


def _parts(lines: Column, quoted: Column) -> Column:
    """A passage as a whole, and its paragraphs and lines where it has several; each with its kind and bare text."""
    whole = F.array_join(lines, "\n")
    several = lambda parts: F.when(F.size(parts) > 1, parts).otherwise(F.array().cast("array<string>"))
    telling = F.filter(several(lines), lambda line: ~quoted | (F.size(F.split(F.trim(line), r"\s+")) >= LINE_WORDS))
    kinds = (F.array(whole), several(F.split(whole, r"\n\s*\n")), telling)
    bare = lambda kind: lambda part: F.struct(F.lit(kind).alias("kind"), F.lower(F.regexp_replace(part, r"\s+", "")).alias("words"))
    return F.filter(F.concat(*(F.transform(parts, bare(kind)) for kind, parts in enumerate(kinds))), lambda part: part["words"] != "")


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """``thread, message, reply_to, start, depth, own_text``: one row for each row of ``messages``.

    ``messages`` has ``thread``, ``message`` (a number that rises with time) and
    ``text``. ``reply_to`` is null for messages that quote nothing known; those open a
    conversation. ``start`` is the message that opened it and ``depth`` the number of
    replies in between, so (thread, start, message) is reply order: answers follow
    what they answer. ``own_text`` has no quoted lines; for null texts it is null.
    Messages without a thread or number stand alone.
    """
    text = F.col("text").cast("string")
    parsed = settled(messages.select("thread", "message", text.alias("text")).withColumn("passages", _passages(F.coalesce("text", F.lit("")))))
    passages = parsed.where("thread is not null and message is not null").select("thread", "message", F.posexplode("passages").alias("place", "passage"))
    parts = passages.select("thread", "message", "place", "passage.level", F.explode(_parts(F.col("passage.lines"), F.col("passage.level") > 0)).alias("part"))
    hashed = parts.select(
        "thread", "message", "place", "level", "part.kind", F.xxhash64("part.words").alias("a"), F.crc32("part.words").alias("b"), F.char_length("part.words").alias("size")
    )
    written = hashed.where("level = 0").groupBy("thread", "a", "b").agg(F.min("message").alias("source"))
    quoted = hashed.where("level > 0").join(written, ["thread", "a", "b"]).where("source < message")
    quote = ["thread", "message", "level", "source"]
    amounts = quoted.groupBy(*quote, "place", "kind").agg(F.sum("size").alias("size")).groupBy(*quote, "place").agg(F.max("size").alias("size"))
    amounts = amounts.groupBy(*quote).agg(F.sum("size").alias("size"))
    answered = F.min(F.struct("level", (-F.col("size")).alias("less"), (-F.col("source")).alias("minus")))
    replies = amounts.groupBy("thread", "message").agg((-answered["minus"]).alias("reply_to"))

    chains = settled(replies.select("thread", "message", F.col("reply_to").alias("start"), F.lit(1).cast("long").alias("depth")))
    while True:
        up = chains.select("thread", F.col("message").alias("start"), F.col("start").alias("higher"), F.col("depth").alias("more"))
        moved = settled(chains.join(up, ["thread", "start"], "left"))
        chains = moved.select("thread", "message", F.coalesce("higher", "start").alias("start"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if not moved.where("higher is not null").take(1):
            break
    own = F.array_join(F.flatten(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["lines"])), "\n")
    return (
        parsed.join(replies, ["thread", "message"], "left").join(chains, ["thread", "message"], "left")
        .select("thread", "message", "reply_to", F.coalesce("start", "message").alias("start"), F.coalesce("depth", F.lit(0)).alias("depth"),
                F.when(F.col("text").isNotNull(), F.trim(own)).alias("own_text"))
    )

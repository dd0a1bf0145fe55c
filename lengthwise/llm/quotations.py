"""Reply-ordered conversations from messages that quote each other.

Mail-like messages repeat what they answer behind ``>`` marks. The quotes show which message
a reply belongs to, but in a training text they only repeat it. Here quoted passages are
traced to the message they come from, replies are ordered by those links, and the quotes are
left out. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthwise.llm.tables import stored

_MARKS = r"^(?:[ \t]*>)+"
_INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*$"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[\s ]+", " "))


def _parsed(messages: DataFrame) -> DataFrame:
    """Replace each message's text by its own ``content`` and the ``passages`` in it.

    Passages are the distinct lines and paragraphs, as structs of quote level and hash. A
    paragraph is a run of lines on one quote level without a blank line. Its lines are joined
    before hashing, so that it is still found after it was wrapped anew.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("text")))
    own = F.filter("lines", lambda line, i: (line["level"] == 0) & ~(
        (F.coalesce(F.get("lines", i + 1)["level"], F.lit(0)) > 0) & line["text"].rlike(_INTRODUCTION)))
    first = lambda line, i: (line["text"] != "") & F.coalesce(
        (F.get("lines", i - 1)["level"] != line["level"]) | (F.trim(F.get("lines", i - 1)["text"]) == ""), F.lit(True))
    starts = F.filter(F.transform("lines", lambda line, i: F.when(first(line, i), i)), lambda i: i.isNotNull())
    paragraphs = F.transform("starts", lambda at, k: F.struct(F.get("lines", at)["level"].alias("level"), F.array_join(F.transform(
        F.slice("lines", at + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - at), lambda line: line["text"]), " ").alias("text")))
    normal = F.transform(F.concat("lines", paragraphs), lambda p: F.struct(p["level"].alias("level"), _normalised(p["text"]).alias("text")))
    hashed = F.transform(F.filter(normal, lambda p: p["text"] != ""), lambda p: F.struct(
        p["level"].alias("level"), F.xxhash64(p["text"]).alias("hash")))
    content = F.trim(F.array_join(F.transform(own, lambda line: line["text"]), "\n"), F.lit(" \t\r\n"))
    return (messages.withColumn("lines", lines).withColumn("starts", starts)
            .withColumns({"content": content, "passages": F.array_distinct(hashed)}).drop("text", "lines", "starts"))


def _roots(replies: DataFrame) -> DataFrame:
    """For each reply (conv_id, turn, parent), the turn that began its thread, and its depth.

    Every step doubles how far back a reply sees, so long threads need few.
    """
    known = stored(replies.select("conv_id", "turn", F.col("parent").alias("root"), F.lit(1).alias("depth")), "quotations")
    while True:
        above = known.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        joined = known.join(above, ["conv_id", "root"], "left")
        if joined.where("higher is not null").isEmpty():
            return known
        known = stored(joined.select("conv_id", "turn", F.coalesce("higher", "root").alias("root"),
                                     (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "quotations")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, each reply linked to the message that it quotes.

    ``messages`` has conv_id, turn (a number that grows with time), role and text; other
    columns are ignored. Returns, per input row: these three keys; ``content``, the text
    without quoted lines and the lines that introduce them; ``parent_turn``, the latest
    earlier message of the conversation that wrote a passage quoted here, on the lowest quote
    level that has one; ``root_turn`` and ``depth`` of the reply in its thread; ``n_quoted``
    and ``n_linked``, its quoted passages and those traced to their message.
    Ordered by conv_id, root_turn and turn, every reply follows the message it answers.

    A message that quotes nothing known begins a thread. Null texts are empty; rows without
    conv_id or turn stay unlinked; repeated rows get equal answers.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn(
        "key", F.xxhash64("conv_id", "turn", "text"))
    parsed = stored(_parsed(rows), "quotations")
    passages = parsed.where("conv_id is not null and turn is not null").select("key", "conv_id", "turn", F.inline("passages"))
    # Passages of one text meet in a window instead of a join, so frequent ones don't multiply.
    # Dealt out by the window's keys, repeated rows are dropped without a shuffle of their own.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    traced = (passages.repartition("conv_id", "hash").distinct()
              .withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)).where("level > 0"))
    links = stored(traced.groupBy("key", "conv_id", "turn").agg(
        F.count("*").alias("n_quoted"), F.count("source").alias("n_linked"),
        F.max(F.when(F.col("source").isNotNull(), F.struct(-F.col("level"), "source")))["source"].alias("parent_turn")), "quotations")
    replies = links.where("parent_turn is not null").groupBy("conv_id", "turn").agg(F.max("parent_turn").alias("parent"))
    # Threads are joined to the links first, so that the messages' texts are moved once.
    placed = links.join(_roots(replies), ["conv_id", "turn"], "left").drop("conv_id", "turn")
    linked = parsed.drop("passages").join(placed, "key", "left")
    return linked.select(
        "conv_id", "turn", "role", "content", "parent_turn", F.coalesce("root", "turn").alias("root_turn"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"))

"""Rebuild conversations from messages that quote what they answer.

A reply repeats messages before it, or parts of them, behind quote marks, which may be nested. The
quoted passages are hashed and joined to the messages that first wrote them; the links give the order
of replies, and the quotes are then left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.graph import connected_components
from fleetlens.session import written

MARKS = "^[ \\t]*(?:>[ \\t]?)+"
# Passages in more messages than this are compared once for all messages that hold the same ones.
MANY = 100
# Control characters that stand before a run of lines and after its level.
RUN, LEVEL = "\x1d", "\x1f"


def passages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``own`` text, and the ``parts`` of every message as structs of level and mark.

    The level counts quote marks. Parts are the paragraphs, the runs of lines of one level, and all
    lines of a level together; marks are hashes of them without regard to case and white space.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\\r?\\n")

    def level(line: Column) -> Column:
        return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))

    parsed = messages.select("message_id", F.transform(lines, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("line"))).alias("_lines"))

    def marked(line: Column, i: Column) -> Column:
        same = line["level"].eqNullSafe(F.get("_lines", i - 1)["level"])
        start = F.concat(F.lit(RUN), line["level"].cast("string"), F.lit(LEVEL))
        return F.concat(F.when(same, F.lit("\n")).otherwise(start), F.translate(line["line"], RUN + LEVEL, "  "))

    def part(depth: Column, text: Column) -> Column:
        return F.struct(depth.alias("level"), F.trim(F.regexp_replace(F.lower(text), "\\s+", " ")).alias("text"))

    own = F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    runs = F.filter(F.split(F.array_join(F.transform("_lines", marked), ""), RUN), lambda x: x != "")
    runs = F.transform(runs, lambda x: F.struct(F.substring_index(x, LEVEL, 1).cast("int").alias("level"), F.substring_index(x, LEVEL, -1).alias("text")))
    split = parsed.select("message_id", F.btrim(own, F.lit(" \t\r\n")).alias("own"), runs.alias("_runs"))

    whole = F.transform(F.array_distinct(F.col("_runs.level")), lambda n: part(n, F.array_join(F.filter("_runs", lambda x: x["level"] == n)["text"], "\n")))
    paragraphs = F.flatten(F.transform("_runs", lambda x: F.transform(F.split(x["text"], "\\n\\s*\\n"), lambda y: part(x["level"], y))))
    parts = F.concat(whole, F.transform("_runs", lambda x: part(x["level"], x["text"])), paragraphs)
    split = split.select("message_id", "own", F.array_distinct(F.filter(parts, lambda x: x["text"] != "")).alias("_parts"))
    return split.select("message_id", "own", F.transform("_parts", lambda x: F.struct(x["level"].alias("level"), F.unhex(F.md5(x["text"])).alias("mark"))).alias("parts"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in conversations, without quotes: one row per row of ``messages``.

    ``messages`` has ``message_id`` (not null) and ``text``. Returns ``conversation_id`` (the
    ``message_id`` of its first message), ``position`` (replies before it, from the first message on),
    ``message_id``, ``reply_to`` (null for a first message) and ``text``. A reply belongs to a message
    that wrote something it quotes, behind as few quote marks as any message wrote. Of these it is the
    one that shares most passages with the quote, nested ones included, and of equals the one with the
    least id. A quote that no message wrote links to nothing. Messages that quote each other in a
    circle, and replies to them, have no position; their conversation has their least id.
    """
    known = written(passages(messages), "quoted-passages")
    threads = _threads(_parents(known))
    position = F.when(F.col("reply_to").isNull(), F.lit(0).cast("long")).otherwise(F.col("depth"))
    return known.join(threads, "message_id", "left").select(
        F.coalesce("first", "message_id").alias("conversation_id"), position.alias("position"), "message_id", "reply_to", F.col("own").alias("text")
    )


def _parents(known: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` of every message that quotes another.

    Pairs of messages are formed only through passages that few messages hold. What many hold adds to
    the score of these pairs; messages that share nothing else are compared by their sets of common
    passages, each set once.
    """
    held = known.select("message_id", F.explode("parts").alias("part"))
    wrote = held.filter("part.level = 0").groupBy(F.col("part.mark").alias("mark")).agg(F.min("message_id").alias("_least"), F.max("message_id").alias("_most"))
    quotes = held.filter("part.level > 0").select("message_id", "part.level", "part.mark")
    nearest = quotes.join(wrote, "mark").filter("_least <> message_id OR _most <> message_id").groupBy("message_id").agg(F.min("level").alias("_nearest"))
    # The quote as its writer had it: without the marks that the reply put before it.
    asked = quotes.join(nearest, "message_id").filter("level >= _nearest")
    asked = written(asked.select("message_id", F.struct((F.col("level") - F.col("_nearest")).alias("level"), "mark").alias("part")).distinct(), "quotes")
    common = written(held.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") > MANY).select("part"), "common-passages")

    def common_of(parts: DataFrame, name: str) -> DataFrame:
        return parts.join(common, "part").groupBy("message_id").agg(F.sort_array(F.collect_set("part")).alias(name))

    asked_common = common_of(asked, "_asked")
    held_common = common_of(held, "_held").withColumnRenamed("message_id", "reply_to")

    few = held.join(common, "part", "left_anti").distinct().withColumnRenamed("message_id", "reply_to")
    pairs = asked.join(few, "part").filter("message_id <> reply_to").groupBy("message_id", "reply_to")
    pairs = pairs.agg(F.count("*").alias("_n"), F.min("part.level").alias("_level"))
    pairs = pairs.join(asked_common, "message_id", "left").join(held_common, "reply_to", "left")
    pairs = pairs.filter((F.col("_level") == 0) | F.exists(F.array_intersect("_asked", "_held"), lambda x: x["level"] == 0))
    also = F.when(F.col("_asked").isNotNull() & F.col("_held").isNotNull(), F.size(F.array_intersect("_asked", "_held"))).otherwise(0)
    pairs = pairs.select("message_id", "reply_to", (F.col("_n") + also).alias("score"))

    # Two messages for each set, as a message does not answer itself.
    by_id = Window.partitionBy("_held").orderBy("reply_to")
    writers = held_common.withColumn("_rank", F.row_number().over(by_id)).filter("_rank <= 2").drop("_rank")
    writers = writers.withColumn("part", F.explode("_held")).filter("part.level = 0")
    sets = asked_common.select("_asked").distinct().withColumn("part", F.explode("_asked")).filter("part.level = 0")
    best = sets.join(writers, "part").select("_asked", "reply_to", F.size(F.array_intersect("_asked", "_held")).alias("score")).distinct()
    by_score = Window.partitionBy("_asked").orderBy(F.desc("score"), "reply_to")
    best = best.withColumn("_rank", F.row_number().over(by_score)).filter("_rank <= 2")
    alike = asked_common.join(best, "_asked").filter("message_id <> reply_to").select("message_id", "reply_to", "score")

    found = pairs.unionByName(alike).groupBy("message_id").agg(F.min(F.struct((-F.col("score")).alias("score"), "reply_to")).alias("_best"))
    return found.select("message_id", "_best.reply_to")


def _threads(links: DataFrame) -> DataFrame:
    """``links`` with the ``first`` message above each reply and the ``depth`` below it.

    Every round doubles the distance looked back, so long threads take few rounds.
    """
    reach = links.select("message_id", "reply_to", F.col("reply_to").alias("first"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("more"))
    reach = written(reach, "reply-threads")
    left, before = reach.count(), None
    while left and left != before:
        step = reach.select(F.col("message_id").alias("first"), F.col("first").alias("_next"), F.col("depth").alias("_depth"), F.col("more").alias("_more"))
        further = reach.filter("more").join(step, "first", "left").select(
            "message_id",
            "reply_to",
            F.coalesce("_next", "first").alias("first"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_more", F.lit(False)).alias("more"),
        )
        reach = written(reach.filter("NOT more").unionByName(further), "reply-threads")
        left, before = reach.filter("more").count(), left
    if not left:
        return reach.drop("more")
    # What no round can finish leads into a circle.
    circles = reach.filter("more")
    least = connected_components(circles.select(F.col("message_id").alias("id")), circles.select(F.col("message_id").alias("src"), F.col("reply_to").alias("dst")))
    circles = circles.join(least, circles["message_id"] == least["id"]).select("message_id", "reply_to", F.col("component").alias("first"), F.lit(None).cast("long").alias("depth"))
    return reach.filter("NOT more").drop("more").unionByName(circles)

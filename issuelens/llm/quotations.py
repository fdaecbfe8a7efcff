"""Conversations rebuilt from the quotations in their messages.

A message may quote earlier ones: lines behind one or more ``>``, one for each
level. The passage quoted at a level is compared with what the messages say
themselves by a hash of its wording, case and white space aside; so is each of its
lines, as quotations get shortened and edited. A message answers the earlier one
that says most of what it quotes at the first level, the latest of several.
Where that level leads to no message, as when the one quoted is missing, the next
level that does counts.
Following the answers up gives each message its conversation and its depth in
it. All of this is Spark column expressions and joins.

Repeated rows count as one message. Null and empty messages quote nothing and
are quoted by none. Messages without a ``conv_id`` are one thread of their own;
a message without a ``turn`` is never earlier than another and answers none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelens.workspace import stored

QUOTED = r"^([ \t]*>)+"


def own_text(text: Column) -> Column:
    """A message without its quoted lines and without blank lines around the rest."""
    kept = F.filter(F.split(text, "\r?\n"), lambda line: ~line.rlike(QUOTED))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def _passages(messages: DataFrame) -> DataFrame:
    """What each message says (level 0) and quotes: whole levels and their single lines, as digests with a weight.

    A whole level weighs more than its lines together.
    """
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTED, 0), "[^>]", ""))
    wording = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTED, "")), r"\s+", " "))
    parsed = F.transform(F.split("text", "\r?\n"), lambda line: F.struct(level(line).alias("level"), wording(line).alias("wording")))
    lines = messages.select("thread", "turn", "message_id", F.filter(parsed, lambda line: line["wording"] != "").alias("lines"))

    def whole(level: Column) -> Column:
        own = F.filter("lines", lambda line: line["level"] == level)
        text = F.concat(F.lit("\n"), F.array_join(F.transform(own, lambda line: line["wording"]), "\n"))
        return F.struct(level.alias("level"), text.alias("wording"), (F.size(own) + 1).alias("weight"))

    single = F.transform("lines", lambda line: F.struct(line["level"], line["wording"], F.lit(1).alias("weight")))
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    return lines.select("thread", "turn", "message_id", F.inline(F.concat(single, F.transform(levels, whole)))).withColumn(
        "wording", F.unhex(F.md5("wording"))
    )


def _latest_origins(lines: DataFrame) -> DataFrame:
    """For each thread, wording and turn, the latest message of an earlier turn that says it: ``origin``.

    Turns are sorted across the cluster and cut into pieces, so a wording that
    recurs through a long thread is spread over several tasks. What was said
    before a piece is carried into it.
    """
    said = F.max(F.when(F.col("level") == 0, F.struct("turn", "message_id"))).alias("said")
    turns = lines.groupBy("thread", "wording", "turn").agg(said).repartitionByRange("thread", "wording", "turn")
    turns = stored(turns.withColumn("piece", F.spark_partition_id()))
    piece = ["thread", "wording", "piece"]
    before = (Window.unboundedPreceding, -1)
    in_piece = F.max("said").over(Window.partitionBy(piece).orderBy("turn").rowsBetween(*before))
    ahead = F.max("last").over(Window.partitionBy("thread", "wording").orderBy("piece").rowsBetween(*before))
    carried = turns.groupBy(piece).agg(F.max("said").alias("last")).select(*piece, ahead.alias("carried"))
    origin = F.coalesce("near", "carried").alias("origin")
    return (
        turns.withColumn("near", in_piece)
        .join(carried.filter("carried is not null"), piece, "left")
        .select("thread", "wording", "turn", origin)
        .filter("origin is not null")
    )


def _answered(messages: DataFrame) -> DataFrame:
    """The message each one answers: message_id, reply_to."""
    passages = _passages(messages).filter("turn is not null")
    quotes = passages.filter("level > 0").groupBy("thread", "turn", "message_id", "wording")
    quotes = quotes.agg(F.min("level").alias("level"), F.max("weight").alias("weight"))
    said = quotes.join(_latest_origins(passages), ["thread", "wording", "turn"]).groupBy("message_id", "level", "origin")
    nearest = F.max(F.struct((-F.col("level")).alias("nearness"), "weight", "origin"))
    return said.agg(F.sum("weight").alias("weight")).groupBy("message_id").agg(nearest["origin"]["message_id"].alias("reply_to"))


def _with_roots(answers: DataFrame) -> DataFrame:
    """First message and depth of every message, by doubling the reach of its upward link."""
    first_step = F.col("reply_to").isNotNull().cast("long")
    reached = stored(answers.select("message_id", F.col("reply_to").alias("up"), first_step.alias("depth")))
    while True:
        links = reached.filter("up is not null")
        above = links.select(F.col("message_id").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"))
        deeper = (F.col("depth") + F.col("more")).alias("depth")
        moved = stored(links.join(above, "up").select("message_id", F.col("higher").alias("up"), deeper))
        if moved.isEmpty():
            break
        farthest = F.max(F.struct("depth", "up")).alias("far")
        reached = reached.unionByName(moved).groupBy("message_id").agg(farthest)
        reached = stored(reached.select("message_id", "far.up", "far.depth"))
    return reached.select("message_id", F.coalesce("up", "message_id").alias("conversation_id"), "depth")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (conv_id, turn, role, text) in reply order, without quotations.

    Returns one row per message: conversation_id (its first message), depth
    (answers between the two), message_id, reply_to, conv_id, turn, role and
    text. Sorted by depth and turn, every message follows the one it answers.
    """
    given = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("-"))
    # As JSON, so that a null differs from an empty text and no column runs into the next.
    content = F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}))
    named = messages.select("conv_id", "turn", "role", "text").withColumns(
        {
            "thread": F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
            "message_id": F.concat_ws("/", given("conv_id"), given("turn"), content),
        }
    )
    named = stored(named.dropDuplicates(["message_id"]))
    answers = stored(named.select("message_id").join(_answered(named), "message_id", "left"))
    return (
        named.join(answers, "message_id")
        .join(_with_roots(answers), "message_id")
        .withColumn("text", own_text(F.col("text")))
        .select("conversation_id", "depth", "message_id", "reply_to", "conv_id", "turn", "role", "text")
    )

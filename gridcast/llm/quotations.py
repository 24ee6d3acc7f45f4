"""Conversations rebuilt from quotations.

Replies quote what they answer behind ``>`` marks, nested for older messages.  Each run of
lines of one level is a passage; a quoted passage, or a paragraph or line of it, leads to
the latest earlier message that has the same among its own words.  Following these links gives the conversations,
whose messages are returned in reply order and without the quotations.  All of it is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize

_MARKS = r"^(?:\s*>)+ ?"
#: Lines that introduce a quotation, with at most an empty line between, belong neither to the
#: words before nor to the quotation.
_ATTRIBUTION = r"(?m)^On .{1,200} wrote:[ \t\r]*$(?=\n(?:[ \t\r]*\n)?[ \t]*>)"
#: Share of what a message quotes that must stand in its parent.  Passages, paragraphs and lines
#: all count, so a quotation of parts of paragraphs reaches a third; a stray greeting doesn't.
_MIN_QUOTED = 0.25


def _level(line: Column) -> Column:
    return F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t\r", ""))


def normalised(text: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def message_passages(messages: DataFrame) -> DataFrame:
    """(message_id, text) with a column passages: (level, text) of each run of lines with the
    same number of ``>`` marks, in order.  Own words have level 0."""
    lines = messages.withColumn("lines", F.split(F.regexp_replace(F.coalesce("text", F.lit("")), _ATTRIBUTION, ""), "\n"))
    lines = lines.withColumn("levels", F.transform("lines", _level))
    begins = F.filter(F.sequence(F.lit(0), F.size("levels") - 1), lambda i: (i == 0) | (F.get("levels", i) != F.get("levels", i - 1)))
    runs = lines.withColumn("begins", begins).withColumn("ends", F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("levels"))))
    passages = F.transform(
        F.arrays_zip("begins", "ends"),
        lambda x: F.struct(
            F.get("levels", x["begins"]).alias("level"),
            F.array_join(F.transform(F.slice("lines", x["begins"] + 1, x["ends"] - x["begins"]), lambda s: F.regexp_replace(s, _MARKS, "")), "\n").alias("text"),
        ),
    )
    return runs.select("message_id", passages.alias("passages"))


def latest_before(rows: DataFrame, partitions: int) -> DataFrame:
    """For rows (key, at, own), the largest `at` of an earlier row with the same key and own
    true, as column `before`.

    Rows are sorted over all partitions by key and `at`, so a frequent key takes many of
    them; each partition then only needs the last own row of those before it."""
    order = ["key", "at", "own"]
    dealt = materialize(rows.repartitionByRange(partitions, *order).withColumn("slot", F.spark_partition_id()))
    own = F.when(F.col("own"), F.struct("key", "at"))
    ends = dealt.groupBy("slot").agg(F.max(own).alias("last"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    ends = materialize(ends.select("slot", F.max("last").over(earlier).alias("carried")))
    inside = Window.partitionBy("slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = F.greatest(F.max(own).over(inside), "carried")
    found = dealt.join(F.broadcast(ends), "slot").withColumn("last", last)
    return found.withColumn("before", F.when(F.col("last.key") == F.col("key"), F.col("last.at"))).drop("slot", "carried", "last")


def reply_links(passages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of the messages that quote an earlier one.

    passages has one row (message_id, level, text) each.  Whole passages, their paragraphs and
    their lines are compared, so quotations may be trimmed or answered in between.  The parent is found at the lowest
    quote level that leads anywhere; of several there, most quoted characters win, then the
    latest message."""

    def cut(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda x: F.struct(F.lit(kind).alias("kind"), normalised(x).alias("text")))

    # equal passages have equal paragraphs and lines too and so count more than a line within others
    pieces = F.concat(cut("passage", F.array("text")), cut("paragraph", F.split("text", r"\n\s*\n")), cut("line", F.split("text", "\n")))
    pieces = passages.select(F.col("message_id").alias("at"), "level", F.explode(pieces).alias("piece"))
    rows = pieces.select("at", "level", (F.col("level") == 0).alias("own"), F.xxhash64("piece").alias("key"), F.length("piece.text").alias("n_chars"))
    rows = rows.where("n_chars > 0 and at is not null")
    partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quoted = latest_before(rows, partitions).where("not own").withColumn("before", F.expr("if(before < at, before, null)"))
    sums = quoted.groupBy("at", "level", "before").agg(F.sum("n_chars").alias("n_chars"))
    best = F.max(F.when(F.col("before").isNotNull(), F.struct("n_chars", "before"))).alias("best")
    levels = sums.groupBy("at", "level").agg(best, F.sum("n_chars").alias("total")).where(F.col("best.n_chars") >= _MIN_QUOTED * F.col("total"))
    return levels.groupBy(F.col("at").alias("message_id")).agg(F.min_by("best.before", "level").alias("parent_id"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth) of all messages with a parent.

    Each round doubles the distance that a message looks up, so a conversation of a thousand
    replies in a row takes ten rounds.  Messages that have found their root leave the rounds."""
    answers = links.select(F.col("message_id").alias("up"), F.lit(True).alias("more"))
    looks = links.select("message_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth")).join(answers, "up", "left")
    looks = materialize(looks.select("message_id", "up", "depth", F.col("more").isNotNull().alias("more")))
    found, climbing = looks.where("not more"), looks.where("more")
    while climbing.limit(1).count():
        above = found.union(climbing).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("further"), F.col("more").alias("still"))
        after = climbing.join(above, "up").select("message_id", F.col("next").alias("up"), (F.col("depth") + F.col("further")).alias("depth"), F.col("still").alias("more"))
        after = materialize(after)
        found, climbing = found.union(after.where("not more")), after.where("more")
    return found.select("message_id", F.col("up").alias("conversation_id"), "depth")


def reply_ordered_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message id, in reply order: (conversation_id, depth, message_id, parent_id,
    n_quoted, text).

    Ids must grow with time.  conversation_id is the message that began it; every message
    comes after the one it answers.  text is what the message itself says.  Rows with the
    same id are one message, whose smallest text counts; a null text is empty; a message
    with a null id or without known quotations is a conversation of its own."""
    rows = messages.groupBy(F.col(id_col).alias("message_id")).agg(F.min(text_col).alias("text"))
    split = materialize(message_passages(rows))
    links = materialize(reply_links(split.select("message_id", F.inline("passages"))))
    own = F.filter("passages", lambda x: x["level"] == 0)
    spoken = split.select(
        "message_id",
        F.aggregate("passages", F.lit(0), lambda n, x: n + (x["level"] > 0).cast("int")).alias("n_quoted"),
        F.regexp_replace(F.array_join(F.transform(own, lambda x: x["text"]), "\n"), r"^\s+|\s+$", "").alias("text"),
    )
    placed = spoken.join(links, "message_id", "left").join(conversation_roots(links), "message_id", "left")
    return placed.select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "n_quoted", "text"
    ).orderBy("conversation_id", "depth", "message_id")

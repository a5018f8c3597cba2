"""Reply-ordered chats from messages that quote each other.

Messages of a mailbox or forum name what they answer only by quoting it. Lines
that begin with ``>`` are quotations, one level for each sign. The passages of a
message are the sentences of each level, which hold together when a mail program
wraps them anew, and its lines. Their letters and digits, without case, are hashed,
and quoted passages are matched with those that messages of the same conversation
wrote themselves. A passage that several wrote is that of the last one before the
quotation. Of the shallowest level with a known passage, the message that wrote most
is the one replied to: where the message answered is missing, deeper quotations still
name the one before it.

Links always lead to earlier messages, so each conversation falls into trees.
Their roots and the depth of each message are found by doubling: every pass
replaces a link by the link behind it, and a chain of thousands of replies takes a
dozen passes. Messages that have reached their root leave the work. Quotations are then cut out of the texts.

All steps are DataFrame expressions, aggregates, windows and joins, and no conversation
is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import keep
from feedline.operators.records import compute_once

QUOTE_SIGNS = r"^[ \t]*(?:>[ \t]*)+"
#: The line with which mail programs introduce a quotation.
INTRODUCTION = r"^On .{1,200} wrote:[ \t]*$"
SENTENCE_ENDS = ".!?…。！？"


def quote_level(line: Column) -> Column:
    """How many quote signs a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_SIGNS, 0), "[^>]", ""))


def message_lines(text: Column) -> Column:
    """The lines of a text as structs of ``level`` and ``text``, the text without quote signs.
    The level of a line that introduces a quotation right after it is -1."""
    lines = F.split(text, "\r?\n")
    # A blank line may stand between the introduction and what it introduces.
    follows = lambda at: (quote_level(F.get(lines, at + 1)) > 0) | (
        (F.trim(F.get(lines, at + 1)) == "") & (quote_level(F.get(lines, at + 2)) > 0)
    )
    introduces = lambda line, at: line.rlike(INTRODUCTION) & F.coalesce(follows(at), F.lit(False))
    return F.transform(
        lines,
        lambda line, at: F.struct(
            F.when(introduces(line, at), F.lit(-1)).otherwise(quote_level(line)).alias("level"),
            F.regexp_replace(line, QUOTE_SIGNS, "").alias("text"),
        ),
    )


def own_text(lines: Column) -> Column:
    """A text without its quotations and their introductions, trimmed."""
    own = F.transform(F.filter(lines, lambda line: line["level"] == 0), lambda line: line["text"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame) -> DataFrame:
    """``conversation, message, level, hash, letters``: the different sentences and lines of each level."""
    levels = F.array_distinct(F.filter("lines.level", lambda level: level >= 0))
    leveled = messages.select("conversation", "message", "lines", F.explode(levels).alias("level"))
    own = F.transform(F.filter("lines", lambda line: line["level"] == F.col("level")), lambda line: line["text"])
    # Letters, digits, the ends of sentences and those of lines.
    bare = F.regexp_replace(F.lower(F.array_join(own, "\n")), rf"[^\p{{L}}\p{{N}}{SENTENCE_ENDS}\n]+", "")
    texts = compute_once(leveled.select("conversation", "message", "level", bare.alias("bare")), text=F.col("bare")).drop("bare")
    lines = F.split(F.translate("text", SENTENCE_ENDS, ""), "\n")
    sentences = F.split(F.translate("text", "\n", ""), f"[{SENTENCE_ENDS}]+")
    words = texts.select("conversation", "message", "level", F.explode(F.array_distinct(F.concat(lines, sentences))).alias("words"))
    filled = words.where("words != ''")
    return filled.select("conversation", "message", "level", F.xxhash64("words").alias("hash"), F.length("words").alias("letters"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conversation, message, reply_to`` for messages that quote an earlier one.
    ``message`` and ``reply_to`` are structs of the number ``message`` and a ``key``."""
    found = passages(messages).withColumn("author", F.when(F.col("level") == 0, F.col("message")))
    # Only occurrences of one passage within one conversation are put in order.
    earlier = Window.partitionBy("conversation", "hash").orderBy("message.message").rangeBetween(Window.unboundedPreceding, -1)
    quoted = found.withColumn("author", F.max("author").over(earlier)).where("level > 0 and author is not null")
    votes = quoted.groupBy("conversation", "message", "level", "author").agg(F.sum("letters").alias("letters"))
    best = F.struct(-F.col("level"), "letters", "author")
    return votes.groupBy("conversation", "message").agg(F.max_by("author", best).alias("reply_to"))


def reply_trees(links: DataFrame) -> DataFrame:
    """``conversation, message, thread, depth`` for every message with a link:
    the message at the root of its replies and how many links lead there."""
    open_paths = keep(links.select("conversation", "message", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    finished = open_paths.limit(0)
    while True:
        behind = finished.unionByName(open_paths).select(
            "conversation", F.col("message").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more")
        )
        longer = keep(open_paths.join(behind, ["conversation", "thread"], "left"))
        finished = finished.unionByName(longer.where("next is null").select(open_paths.columns))
        open_paths = longer.where("next is not null").select(
            "conversation", "message", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth")
        )
        if open_paths.isEmpty():
            return finished


def format_chats(messages: DataFrame) -> DataFrame:
    """``conversation, thread, depth, message, reply_to, role, text, chat, key, thread_key, reply_to_key``.

    ``messages`` has ``conversation``, ``message`` (a number that grows with time),
    ``role`` and ``text``. Each message comes back once, without quotations; sorted
    by conversation, thread, thread_key, depth and message every reply stands behind
    what it answers. A message that quotes nothing known begins a thread of its own
    with depth 0. ``chat`` is the message in chat markup. Null texts and roles count
    as empty. Exact repeats count once. Different messages can share a number:
    ``key``, a hash of role and text, tells them apart, and ``thread_key`` and
    ``reply_to_key`` are the keys of the messages that ``thread`` and ``reply_to``
    name. A message without a number is a thread of its own; rows without a
    conversation are left out. Other columns are ignored.
    """
    content = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    different = messages.where("conversation is not null").select("conversation", "message", *content).distinct()
    named = different.withColumn("id", F.struct("message", F.xxhash64("role", "text").alias("key")))
    single = keep(compute_once(named, lines=message_lines(F.col("text"))).drop("text"))
    numbered = single.where("message is not null").select("conversation", F.col("id").alias("message"), "lines")
    links = keep(reply_links(numbered))
    trees = reply_trees(links).withColumnRenamed("message", "id")
    keys = ["conversation", "id"]
    placed = single.join(links.withColumnRenamed("message", "id"), keys, "left").join(trees, keys, "left")
    own = placed.withColumns({"thread": F.coalesce("thread", "id"), "text": own_text(F.col("lines"))})
    return own.select(
        "conversation",
        F.col("thread.message").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message",
        F.col("reply_to.message").alias("reply_to"),
        "role",
        "text",
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")).alias("chat"),
        F.col("id.key").alias("key"),
        F.col("thread.key").alias("thread_key"),
        F.col("reply_to.key").alias("reply_to_key"),
    )

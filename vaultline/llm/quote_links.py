"""Conversations in reply order, rebuilt from the quotes in their messages.

Lines that start with ``>`` are quotes; the number of marks is their level.
Quoted passages are compared sentence by sentence, by hashes of their
normalised text, so re-wrapped and partial quotes are recognised. A passage
belongs to the first message that wrote it, and a message answers the one
it quotes most of at the lowest level.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vaultline.llm.frames import map_texts, unused_name
from vaultline.sources.storage import materialize

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
#: The line that mail programs put above a quote.
_INTRODUCTION = re.compile(r".*\b(?:wrote|schrieb|a écrit|escribió)\b.*:\s*")
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+")


def _sentences(lines: list[str]) -> list[tuple[int, int]]:
    """``(hash, length)`` of the sentences of one passage."""
    text = " ".join(" ".join(lines).casefold().split())
    return [(xxh3_64_intdigest(s.encode("utf-8", "surrogatepass")) - (1 << 63), len(s)) for s in _SENTENCE_END.split(text) if s]


def parse_message(text: str) -> tuple[str, list[dict]]:
    """The message without quotes, and its passages' sentences as ``(level,
    hash, length)``, level 0 being its own."""
    own: list[str] = []
    parts: list[dict] = []
    passage: list[str] = []
    at = 0

    def close() -> None:
        parts.extend({"level": at, "hash": h, "length": n} for h, n in _sentences(passage))
        passage.clear()

    lines = text.split("\n")
    for i, line in enumerate(lines):
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        body = line[marks.end() :] if marks else line
        quoted_next = i + 1 < len(lines) and _MARKS.match(lines[i + 1])
        introduces = not level and quoted_next and _INTRODUCTION.fullmatch(line)
        if level != at or not body.strip() or introduces:
            close()
            at = level
        if introduces:
            continue
        passage.append(body)
        if not level:
            own.append(line)
    close()
    return "\n".join(own).strip("\n"), parts


_ADDED = ("reply_to", "thread", "depth", "n_quotes", "n_linked")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Add to each message what it answers, and take its quotes out.

    ``messages`` has ``conv_id``, ``turn`` (their order) and ``text``; other
    columns stay, unless they have the name of an added one. Adds ``reply_to`` (the turn it answers, NULL if it quotes
    nothing known), ``thread`` (the turn its thread starts with), ``depth``
    (answers between the two), ``n_quotes`` and ``n_linked`` (quoted
    sentences, and those found in earlier messages). Sorted by ``conv_id,
    thread, turn`` the rows are conversations in reply order.

    Messages with a NULL conversation or turn, or without text, answer
    nothing and start a thread of their own (a NULL turn's ``thread`` is
    NULL). Rows with equal ``conv_id`` and ``turn`` share their quotes' links.
    An empty table gives no rows.
    """
    messages = messages.select(*[c for c in messages.columns if c.lower() not in _ADDED])
    parts = unused_name(messages, "parts")
    parsed = materialize(
        map_texts(messages, "text", parse_message, f"text string, {parts} array<struct<level:int,hash:long,length:int>>"), "parsed-messages"
    )
    sentences = parsed.select("conv_id", "turn", F.inline(parts))
    first = sentences.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("origin"))
    quoted = sentences.where("level > 0").groupBy("conv_id", "turn", "level", "hash").agg(F.sum("length").alias("length"), F.count("*").alias("n"))
    known = quoted.join(first, ["conv_id", "hash"], "left").withColumn("origin", F.when(F.col("origin") < F.col("turn"), F.col("origin")))
    per_origin = known.groupBy("conv_id", "turn", "level", "origin").agg(F.sum("length").alias("length"), F.sum("n").alias("n"))
    links = per_origin.groupBy("conv_id", "turn").agg(
        F.max_by("origin", F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), F.col("length"), F.col("origin")))).alias("reply_to"),
        F.sum("n").alias("n_quotes"),
        F.coalesce(F.sum(F.when(F.col("origin").isNotNull(), F.col("n"))), F.lit(0)).alias("n_linked"),
    )
    links = materialize(links, "quote-links")

    # Follow answers upwards, twice as far in every round.
    up = links.where("reply_to is not null").select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    up = materialize(up, "threads")
    while True:
        over = up.select(F.col("conv_id").alias("_c"), F.col("turn").alias("_t"), F.col("thread").alias("_up"), F.col("depth").alias("_d"))
        joined = up.join(over, (F.col("conv_id") == F.col("_c")) & (F.col("thread") == F.col("_t")), "left")
        up = materialize(
            joined.select("conv_id", "turn", F.coalesce("_up", "thread").alias("thread"),
                          (F.col("depth") + F.coalesce("_d", F.lit(0))).alias("depth"), F.col("_up").isNotNull().alias("moved")), "threads")
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    found = links.join(up.drop("moved"), ["conv_id", "turn"], "left")
    same = parsed["conv_id"].eqNullSafe(found["conv_id"]) & parsed["turn"].eqNullSafe(found["turn"])
    return parsed.join(found, same, "left").select(
        *[parsed[c] for c in parsed.columns if c != parts],
        found["reply_to"],
        F.coalesce(found["thread"], parsed["turn"]).alias("thread"),
        *[F.coalesce(found[c], F.lit(0)).alias(c) for c in ("depth", "n_quotes", "n_linked")],
    )

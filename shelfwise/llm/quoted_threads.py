"""Rebuild conversations from messages that quote one another.

Lines that begin with ``>`` quote an earlier message; each further ``>`` is one
level deeper.  Every quoted passage is normalised and hashed, and joined to the
message of the same thread that says just that, or else to one with a paragraph or line in
common.  The least deep passage with an original names the message replied to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

QUOTED = re.compile(r"\s*((?:>\s?)+)(.*)", re.DOTALL)
#: The line that mail programs put before a quotation.
INTRODUCTION = re.compile(r".{0,200}\b(?:wrote|writes|schrieb|écrit|escribió)\s?:\s*")


def passages(text: str | None) -> list[tuple[int, str]]:
    """Levels and texts of the passages of a message; level 0 is its own text, in one piece."""
    own: list[str] = []
    quoted: list[tuple[int, list[str]]] = []
    level = 0
    for line in (text or "").split("\n"):
        found = QUOTED.fullmatch(line)
        now = found[1].count(">") if found else 0
        if now > level:  # the line before introduces what is quoted here
            before = quoted[-1][1] if level else own
            while before and not before[-1].strip():
                before.pop()
            if before and INTRODUCTION.fullmatch(before[-1]):
                before.pop()
        if found:
            if now != level or not quoted:
                quoted.append((now, []))
            quoted[-1][1].append(found[2])
        else:
            own.append(line)
        level = now
    return [(0, "\n".join(own).strip()), *((n, "\n".join(lines)) for n, lines in quoted)]


def _key(text: str) -> int | None:
    """A hash of the words, whatever the white space and letter case; None without words."""
    words = text.casefold().split()
    return xxhash.xxh64_intdigest(" ".join(words).encode()) - (1 << 63) if words else None


def _parts(text: str) -> dict[int, int]:
    """Keys of the text, its paragraphs and its lines, with their numbers of words."""
    parts = [text, *re.split(r"\n\s*\n", text), *text.split("\n")]
    return {key: len(part.split()) for part in parts if (key := _key(part)) is not None}


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for thread, message, role, text in batch.itertuples(index=False):
            (_, own), *quoted = passages(text)
            quotes = [
                {"level": n, "said": key, "whole": key == _key(x), "words": words}
                for n, x in quoted
                for key, words in _parts(x).items()
            ]
            said = [{"said": key, "whole": key == _key(own)} for key in _parts(own)]
            rows.append((thread, message, role, own, said, quotes))
        out = pd.DataFrame(rows, columns=["thread", "message", "role", "text", "parts", "quotes"])
        yield out.astype({"thread": "Int64", "message": "Int64"})


def conversations(
    messages: DataFrame,
    thread_column: str = "conv_id",
    message_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Messages without quotations, with their place in the conversation.

    Adds ``reply_to`` (the message replied to, null for a first one), ``first_message`` (where the
    conversation starts) and ``depth`` (replies since then).  Sorted by thread, ``first_message``,
    ``depth`` and message, every reply comes after what it answers.  Only earlier messages of the thread can be
    originals; of several with one text, the first is taken.  Where no whole message is quoted,
    the longest quoted paragraph or line decides.  A null text is empty.  A row with a null
    thread or number starts a conversation of its own, and repeated rows stay.
    """
    parsed = staged(
        messages.select(
            F.col(thread_column).cast("long").alias("thread"),
            F.col(message_column).cast("long").alias("message"),
            F.col(role_column).alias("role"),
            F.col(text_column).alias("text"),
        ).mapInPandas(
            _parsed,
            "thread long, message long, role string, text string, parts array<struct<said: long, whole: boolean>>, "
            "quotes array<struct<level: int, said: long, whole: boolean, words: int>>",
        ),
        "messages",
    )
    said = parsed.where("message is not null").select("thread", "message", F.explode("parts").alias("part"))
    originals = said.groupBy("thread", "part.said").agg(
        F.min(F.when(F.col("part.whole"), F.col("message"))).alias("message_said"), F.min("message").alias("part_said")
    )
    originals = staged(originals, "originals")
    quotes = parsed.select("thread", "message", F.explode("quotes").alias("quote")).select("thread", "message", "quote.*")
    in_full = F.col("whole") & F.coalesce(F.col("message_said") < F.col("message"), F.lit(False))
    rank = F.struct("level", ~F.col("in_full"), F.when(~F.col("in_full"), -F.col("words")), -F.col("original"))
    places = (
        quotes.join(originals, ["thread", "said"])
        .withColumn("in_full", in_full)
        .withColumn("original", F.when(F.col("in_full"), F.col("message_said")).otherwise(F.col("part_said")))
        .where("original < message")
        .groupBy("thread", "message")
        .agg(F.min_by("original", rank).alias("reply_to"))
        .withColumn("top", F.col("reply_to"))
        .withColumn("depth", F.lit(1))
        .withColumn("open", F.lit(True))
    )
    places = staged(places, "replies")
    while not places.where("open").isEmpty():  # each round doubles how far up the open messages see
        above = places.select("thread", F.col("message").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        seen = places.where("open").join(above, ["thread", "top"], "left").select(
            "thread",
            "message",
            "reply_to",
            F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("open"),
        )
        places = staged(places.where("not open").unionByName(seen), "replies")
    return parsed.join(places, ["thread", "message"], "left").select(
        F.col("thread").alias(thread_column),
        F.col("message").alias(message_column),
        F.col("role").alias(role_column),
        F.col("text").alias(text_column),
        "reply_to",
        F.coalesce("top", "message").alias("first_message"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )

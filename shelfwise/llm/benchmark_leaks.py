"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a word with digits, a capitalised word and a unit after
a number each turn into a placeholder of their type.  Windows of template words,
and of the words themselves in lower case, are hashed and joined.  Windows that lie on about the same alignment of a
document with an item are then taken together, so a few added or missing words do no harm.  The item
counts as leaked if enough of its windows are there word for word, or as templates whose slots are filled
consistently, so that one value of the question always stands for one value in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import broadcast_if_small, staged

NUMBER, NAME, UNIT = "#", "@", "%"
#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles metres meters mg g kg t oz lb lbs pounds ml cl l litres liters gallons "
    "s sec seconds min minutes h hours day days week weeks month months year years "
    "eur usd gbp euros dollars cents percent degrees watts volts"
).split()
#: A window needs so many words that are no placeholders.
MIN_PLAIN_WORDS = 4
#: Windows belong together if words added or left out shift them by less than half of this.
SHIFT = 16
#: Benchmark windows up to this number (16 bytes each) are sent to every executor.
MAX_BROADCAST_WINDOWS = 2_000_000


def _plain(text: str) -> Column:
    """The words of a text, without punctuation, between single spaces; 1,200.5 is one word."""
    whole = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.trim(F.regexp_replace(whole, r"[^\p{L}\p{M}\p{N}]+", " "))


def _template(plain: Column) -> Column:
    """The same number of words, with placeholders."""
    numbers = F.regexp_replace(plain, r"[^ \d]*\d[^ ]*", NUMBER)
    units = F.regexp_replace(numbers, f"(?<={NUMBER} )(?i:{'|'.join(UNITS)})(?= |$)", UNIT)
    return F.lower(F.regexp_replace(units, r"(?<![^ ])\p{Lu}[\p{Ll}\p{M}]+(?= |$)", NAME))


def _words(df: DataFrame, text: str) -> DataFrame:
    """The words of a text in lower case, ``plain``, and as a template."""
    df = df.withColumn("plain", _plain(text))
    template = F.split(_template(F.col("plain")), " ")
    return df.withColumn("template", template).withColumn("plain", F.split(F.lower("plain"), " "))


def _starts(width: int | Column) -> Column:
    """The first positions (from 1) of windows of ``width`` words."""
    last = F.size("plain") - width + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(df: DataFrame, width: int | Column, window_words: int) -> DataFrame:
    """Rows for each window: its words as they are and, if it has ``window_words``, as a template, with their hash."""
    width = F.lit(width) if isinstance(width, int) else width
    said, template = (F.slice(c, F.col("start"), width) for c in ("plain", "template"))
    df = df.withColumn("start", F.explode(_starts(width))).withColumn("said", said).withColumn("as_template", template)
    forms = F.when(width == window_words, F.array_distinct(F.array("said", "as_template"))).otherwise(F.array("said"))
    return df.withColumn("words", F.explode(forms)).withColumn("hash", F.xxhash64("words"))


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 8,
    min_share: float = 0.5,
) -> DataFrame:
    """One row for each document and benchmark item that stands in it.

    ``share`` is the part of the item's windows found about one alignment, at least
    ``min_share``: of all windows, word for word or with consistent slots, or of those whose template
    tells enough, whichever is most.
    An item with under ``window_words`` words is one window and must stand there word for word,
    in any letter case.  Null texts count as empty.  Rows with a null id match nothing.
    Repeated rows count once.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    items = items.where("item is not null").distinct()

    items = _words(items, "text").where(F.col("plain")[0] != "").withColumn("width", F.least(F.size("plain"), F.lit(window_words)))
    # A template with hardly a word besides placeholders would match anything.
    telling = F.size(F.filter("as_template", lambda w: ~_is_slot(w))) >= MIN_PLAIN_WORDS
    known = _windows(items, F.col("width"), window_words).withColumn("telling", telling)
    known = known.where(F.col("telling") | ~F.exists("words", _is_slot))
    known = staged(known.select("item", "width", "hash", "start", "words", F.col("said").alias("asked"), "telling"), "item-windows")
    hashes = broadcast_if_small(staged(known.select("hash").distinct(), "item-hashes"), MAX_BROADCAST_WINDOWS)
    short = sorted(r[0] for r in known.where(F.col("width") < window_words).select("width").distinct().collect())

    def hashed(words: str, width: int) -> Column:
        return F.transform(_starts(width), lambda i: F.xxhash64(F.slice(words, i, width)))

    found = _words(docs, "text").select("doc", "plain", "template")
    every = [hashed("template", window_words), *(hashed("plain", width) for width in (window_words, *short))]
    found = found.select("doc", F.explode(F.concat(*every)).alias("hash")).join(hashes, "hash", "left_semi")
    suspects = staged(found.select("doc").distinct(), "suspects")

    texts = _words(docs.join(suspects, "doc", "left_semi"), "text")
    passages = [_windows(texts, width, window_words) for width in (window_words, *short)]
    passages = reduce(DataFrame.unionByName, passages).select("doc", "hash", F.col("start").alias("at"), "said", "words")
    slots = F.filter(F.arrays_zip("words", "asked", "said"), lambda w: _is_slot(w["words"]))
    offset = F.col("at") - F.col("start")
    bands = F.explode(F.array(*(F.struct(F.lit(k).alias("half"), F.floor((offset + k * SHIFT // 2) / SHIFT).alias("band")) for k in (0, 1))))
    aligned = (
        passages.join(known, ["hash", "words"])
        .withColumn("slots", F.transform(slots, lambda w: F.struct(w["asked"].alias("asked"), w["said"].alias("said"))))
        .select("*", bands.alias("around"))
        .groupBy("doc", "item", "around")
        .agg(
            F.count_distinct(F.when(F.size("slots") == 0, F.col("start"))).alias("exact_windows"),
            F.count_distinct("start").alias("windows"),
            F.count_distinct(F.when(F.col("telling"), F.col("start"))).alias("telling_windows"),
            F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        )
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["asked"])))
    totals = known.groupBy("item").agg(
        F.count_distinct("start").alias("total"),
        F.count_distinct(F.when(F.col("telling"), F.col("start"))).alias("telling_total"),
    )
    filled = F.greatest(F.col("windows") / F.col("total"), F.col("telling_windows") / F.nullif("telling_total", F.lit(0)))
    share = F.greatest(F.col("exact_windows") / F.col("total"), F.when(consistent, filled))
    return (
        aligned.join(totals, "item")
        .groupBy("doc", "item")
        .agg(F.max(share).alias("share"))
        .where(F.col("share") >= min_share)
        .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "share")
    )

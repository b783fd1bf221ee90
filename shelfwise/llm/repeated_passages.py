"""Remove passages that already stand earlier in the corpus.

A window is ``min_words`` consecutive words of one document.  A word goes when a
window that covers it also starts earlier: in a document with a smaller id, or
further up in the same document.

Suffix automata of reference text decide this on the words themselves.  One
automaton of the whole corpus would not fit a machine, and sending every
document past every shard would cost the square of the corpus.  So text is
dealt to the shards by its content:

* Each window is known by its *marker*, the smallest hash among its runs of
  ``MARKER_WORDS`` words.  Equal windows have equal markers, and neighbouring
  windows mostly share theirs, so a document falls into short pieces.
* Only pieces whose marker occurs again somewhere travel, each text once per
  block of documents, to the shard of the marker.
* In the shard the pieces of a marker stream in corpus order past the automaton
  of the pieces before them.  Where the matching statistic reaches
  ``min_words``, the window is a repeat.

A marker found in very many blocks could gather an unbounded group.  Its windows
travel one by one, dealt by a hash of the whole window, so that a group holds
copies of one window only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import partitions, staged
from shelfwise.llm.suffix_automaton import SuffixAutomaton

MARKER_WORDS = 8
#: Low bits of a marked hash hold the marker's position in its document.
POSITION_BITS = np.uint64(24)
POSITION_MASK = np.uint64((1 << 24) - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
DOCUMENTS_PER_BLOCK = 5_000
#: From so many blocks on, the windows of a marker travel one by one.
WIDE_BLOCKS = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = len(codes) - length + 1
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * FACTOR + codes[j : n + j]
    return _mixed(out)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    n, span = len(x) - width + 1, 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span : width - span + n])


class _Document:
    """The words of a text and the pieces that its windows form."""

    def __init__(self, text: str | None, min_words: int) -> None:
        self.words = (text or "").encode().split()
        self.windows = max(0, len(self.words) - min_words + 1)
        self.markers = self.starts = self.ends = np.zeros(0, np.int64)
        if self.windows:
            self.codes = _mixed(np.fromiter(map(zlib.crc32, self.words), np.uint64, len(self.words)) * FACTOR)
            k = min(MARKER_WORDS, min_words)
            runs = _run_hashes(self.codes, k)
            placed = (runs & ~POSITION_MASK) | (np.arange(len(runs), dtype=np.uint64) & POSITION_MASK)
            least = _sliding_min(placed, min_words - k + 1)
            self.starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
            self.ends = np.r_[self.starts[1:], self.windows]
            self.markers = (least[self.starts] >> POSITION_BITS).astype(np.int64)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _documents(block: pd.DataFrame, min_words: int) -> Iterator[_Document]:
    for text in block["text"]:
        yield _Document(text, min_words)


def _in_order(block: pd.DataFrame) -> pd.DataFrame:
    """Corpus order; rows with equal ids are told apart by their text."""
    return block.sort_values(["id", "text"], kind="stable", na_position="last", ignore_index=True)


def _pieces(
    block: pd.DataFrame, min_words: int, repeated: np.ndarray, wide: np.ndarray
) -> Iterator[tuple[int, _Document, list[tuple[int, int, int, bytes]]]]:
    """Each document with its pieces (key, first window, end window, words) that may be repeats."""
    for row, doc in enumerate(_documents(block, min_words)):
        found: list[tuple[int, int, int, bytes]] = []
        if doc.windows:
            whole: np.ndarray | None = None
            may_repeat, spread = _among(doc.markers, repeated), _among(doc.markers, wide)
            for i in np.flatnonzero(may_repeat):
                key, a, b = int(doc.markers[i]), int(doc.starts[i]), int(doc.ends[i])
                if spread[i]:
                    whole = _run_hashes(doc.codes, min_words) if whole is None else whole
                    found += [
                        (int(whole[w] >> np.uint64(1)), w, w + 1, b" ".join(doc.words[w : w + min_words]))
                        for w in range(a, b)
                    ]
                else:
                    found.append((key, a, b, b" ".join(doc.words[a : b + min_words - 1])))
        yield row, doc, found


def _marker_rows(block: pd.DataFrame, min_words: int, shards: int) -> pd.DataFrame:
    """The markers of a block, each once, by shard; those that the block has twice are told apart."""
    number = int(block["block"].iloc[0])
    every = [doc.markers for doc in _documents(block, min_words)]
    markers, times = np.unique(np.concatenate(every), return_counts=True)
    rows = []
    shard = markers % shards
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in range(shards):
        own = order[cuts[s] : cuts[s + 1]]
        if len(own):
            rows.append((s, number, markers[own].tobytes(), (times[own] > 1).tobytes()))
    return pd.DataFrame(rows, columns=["shard", "block", "markers", "twice"])


def _repeated_rows(shard: pd.DataFrame) -> pd.DataFrame:
    """For each block, those of its markers that occur again, in any block."""
    own = [np.frombuffer(x, np.int64) for x in shard["markers"]]
    twice = [np.frombuffer(x, bool) for x in shard["twice"]]
    markers, blocks = np.unique(np.concatenate(own), return_counts=True)
    rows = []
    for block, mine, again in zip(shard["block"], own, twice, strict=True):
        spread = blocks[np.searchsorted(markers, mine)]
        rows.append((block, mine[(spread > 1) | again].tobytes(), mine[spread >= WIDE_BLOCKS].tobytes()))
    return pd.DataFrame(rows, columns=["block", "repeated", "wide"])


def _joined(parts: pd.Series) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(p for p in parts if p is not None), np.int64))


def _piece_rows(block: pd.DataFrame, markers: pd.DataFrame, min_words: int, shards: int) -> pd.DataFrame:
    """The pieces of a block that may be repeats, each text once, by shard."""
    if block.empty:
        return pd.DataFrame({"shard": [], "block": [], "keys": [], "texts": []})
    sent: dict[int, dict[tuple[int, bytes], None]] = {}
    for _, _, found in _pieces(_in_order(block), min_words, _joined(markers["repeated"]), _joined(markers["wide"])):
        for key, _, _, text in found:
            sent.setdefault(key % shards, {})[key, text] = None
    number = int(block["block"].iloc[0])
    rows = [
        (s, number, np.array([k for k, _ in own], np.int64).tobytes(), b"\n".join(t for _, t in own))
        for s, own in sent.items()
    ]
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "texts"])


def _repeats(shard: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Stream the pieces of each key past the automaton of the pieces before them.

    ``repeats`` holds a byte for each window of each piece: 1 if it stands earlier.
    """
    shard = shard.sort_values("block", ignore_index=True)
    pieces = [x.split(b"\n") for x in shard["texts"]]
    keys = np.concatenate([np.frombuffer(x, np.int64) for x in shard["keys"]])
    places = [(r, i) for r, own in enumerate(pieces) for i in range(len(own))]
    marks: list[list[bytes]] = [[b""] * len(own) for own in pieces]
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0, True])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        reference, waiting, seen = SuffixAutomaton(), [], set()
        for place in order[a:b]:
            r, i = places[place]
            text = pieces[r][i]
            words = text.split()
            windows = len(words) - min_words + 1
            if text in seen:
                marks[r][i] = b"\1" * windows
                continue
            for earlier in waiting:
                reference.add(earlier)
            found = list(reference.matching_statistics(words)) if seen else [0] * len(words)
            marks[r][i] = bytes(n >= min_words for n in found[min_words - 1 :])
            seen.add(text)
            waiting = [words]
    return pd.DataFrame({"block": shard["block"], "shard": shard["shard"], "repeats": [b"".join(m) for m in marks]})


def _kept_rows(block: pd.DataFrame, markers: pd.DataFrame, min_words: int, shards: int) -> pd.DataFrame:
    """The documents of a block without the words that repeated windows cover."""
    if block.empty:
        return pd.DataFrame({"id": [], "n_words": [], "n_removed": [], "kept_text": []})
    block = _in_order(block)
    marks = {s: x for s, x in zip(markers["shard"], markers["repeats"], strict=True) if x is not None}
    at = dict.fromkeys(marks, 0)
    seen: set[tuple[int, bytes]] = set()
    rows = []
    for row, doc, found in _pieces(block, min_words, _joined(markers["repeated"]), _joined(markers["wide"])):
        change = np.zeros(len(doc.words) + 1, np.int64)
        for key, a, b, text in found:
            if (key, text) in seen:
                gone = range(a, b)
            else:
                seen.add((key, text))
                s = key % shards
                own = marks[s][at[s] : at[s] + b - a]
                at[s] += b - a
                gone = [a + i for i, x in enumerate(own) if x]
            for w in gone:
                change[w] += 1
                change[w + min_words] -= 1
        keep = np.cumsum(change[:-1]) == 0
        kept = doc.words if keep.all() else [w for w, k in zip(doc.words, keep, strict=True) if k]
        rows.append((block["id"].iloc[row], len(doc.words), len(doc.words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept_text"])


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a block number that grows with the id; null ids come last."""
    wanted = max(2 * partitions(docs), docs.count() // DOCUMENTS_PER_BLOCK)
    docs = docs.withColumn("place", F.col("id").cast("double"))
    cuts = docs.approxQuantile("place", [i / wanted for i in range(1, wanted)], 0.2 / wanted)
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(edges) > 2:
        docs = Bucketizer(splits=edges, inputCol="place", outputCol="block", handleInvalid="keep").transform(docs)
    else:
        docs = docs.withColumn("block", F.when(F.col("id").isNotNull(), 0))
    return docs.select("id", "text", F.coalesce(F.col("block").cast("int"), F.lit(len(edges))).alias("block"))


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 20
) -> DataFrame:
    """Each document without the passages that stand earlier in the corpus.

    Words are runs of anything but ASCII white space.  Returns the id, ``n_words``,
    ``n_removed`` and ``kept_text`` (the kept words, joined by one space), one row
    per input row.  A null text counts as empty, texts under ``min_words`` words stay
    whole, rows with equal ids go by their text, null ids come last, and other
    columns of ``docs`` are left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = _blocks(docs)
    shards = partitions(docs)
    blocks = docs.groupBy("block")

    markers = (
        blocks.applyInPandas(
            lambda b: _marker_rows(b, min_words, shards), "shard int, block int, markers binary, twice binary"
        )
        .groupBy("shard")
        .applyInPandas(_repeated_rows, "block int, repeated binary, wide binary")
    )
    markers = staged(markers, "markers")
    repeats = (
        blocks.cogroup(markers.groupBy("block"))
        .applyInPandas(
            lambda b, m: _piece_rows(b, m, min_words, shards), "shard int, block int, keys binary, texts binary"
        )
        .groupBy("shard")
        .applyInPandas(lambda s: _repeats(s, min_words), "block int, shard int, repeats binary")
    )
    found = markers.unionByName(repeats, allowMissingColumns=True)
    kept = blocks.cogroup(found.groupBy("block")).applyInPandas(
        lambda b, m: _kept_rows(b, m, min_words, shards),
        f"id {kind}, n_words long, n_removed long, kept_text string",
    )
    return kept.withColumnRenamed("id", id_column)

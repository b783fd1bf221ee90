import random
import re
from collections import Counter, defaultdict

import numpy as np

from shelfwise.llm import source_divergence as sd

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least):
    """The report, group by group and term by term."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = LETTERS.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (other, s), c in counts.items() if other == lang}

        def prices(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        own, common = prices(counts[lang, source]), prices(sum(sources.values(), Counter()))
        pairs = [
            (other, sum((own[t] - q) ** 2 // (own[t] + q) for t, q in prices(c).items()))
            for other, c in sources.items()
            if other != source
        ]
        terms = [
            (t, (own[t] - common[t]) ** 2 // (own[t] + common[t]))
            for t in kept
            if counts[lang, source][t] and own[t] > common[t]
        ]
        for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def _documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, value int")


def test_report_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(sd, "TILE_TERMS", 16)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdeéßЖ" for b in "xyzöÖ"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", "", None])
        pool = words[: 10 + 10 * len(source or "abc")]
        rows.append((" ".join(rng.choice(pool).title() for _ in range(rng.randint(0, 30))) + "1_a-b", lang, source))
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("rare words only", "yy", "a"), (None, "yy", "b"), ("long " * 50_000, "en", "s1")]
    got = sorted(map(tuple, sd.source_divergence(_documents(spark, rows)).collect()))
    assert got == _expected(rows, 10)
    assert ("yy", "a", "pair", "b", 0, 1) in got


def test_repeated_rows_and_empty_table(spark):
    rows = [("same text", "en", "a")] * 12 + [("other text", "en", "b")] * 12
    assert sorted(map(tuple, sd.source_divergence(_documents(spark, rows)).collect())) == _expected(rows, 10)
    assert sd.source_divergence(_documents(spark, rows).limit(0)).count() == 0


def test_tree_prices_whole_quadrants():
    """Sums over random sparse matrices equal those over all cells."""
    rng = np.random.default_rng(4)
    for groups, terms in ((1, 1), (2, 9), (7, 64), (12, 33)):
        matrix = rng.integers(1, 1_000, (groups, terms)) * (rng.random((groups, terms)) < 0.1)
        zero = rng.integers(1, 50, groups)
        row, column = np.nonzero(matrix)
        tree = sd.quadtree(row, column, max(1, (max(groups, terms) - 1).bit_length()))
        a, b = np.triu_indices(groups, 1)
        full = np.where(matrix == 0, zero[:, None], matrix)
        expected = sd.divergence(full[a], full[b]).sum(1)
        assert (sd.compare_groups(a, b, tree, matrix[row, column], zero, terms) == expected).all()

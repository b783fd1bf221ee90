import random

import numpy as np
import pytest
import xxhash

from shelfwise.llm.bit_slices import close_pairs
from shelfwise.llm.components import components
from shelfwise.llm.simhash import near_duplicate_groups


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reached(nodes, linked):
    """The smallest node that each node reaches."""
    out = {}
    for start in sorted(nodes):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [n for n in nodes if n not in out and linked(node, n)]
    return out


def test_groups_equal_brute_force(docs):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=60))) for i in range(40)]
    for i in range(40, 120):  # copies with a word changed
        words = rng.choice(rows)[1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, " \n"), (502, "Two words"), (503, "two WORDS"), (504, "É é"), (505, "w " * 30_000)]
    prints = {i: _fingerprint(text) for i, text in rows}
    groups = _reached(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs(rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_null_ids_repeated_rows_and_empty_table(docs):
    rows = near_duplicate_groups(docs([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "quite another text")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicate_groups(docs([(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bit_slices_find_all_close_pairs(radius):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**63, 700, dtype=np.uint64)
    values[300:] = values[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    found = {(int(i), int(j)) for a, b in close_pairs(values, radius) for i, j in zip(a, b)}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(near)) if i < j}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 90, 90: 90}

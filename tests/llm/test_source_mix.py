import random

import pytest

from shelfwise.llm.source_mix import mix_sources


def _targets(sizes, weights, share, most):
    """Water-filling source by source."""
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        out = {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def test_targets_and_taken_words(docs):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "a", "a", "b", "é", "z", None])) for i in range(600)]
    rows += [(700, None, "b"), (701, "", "only-empty"), (702, "one word", "Z")]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = _targets({s: n for s, n in sizes.items() if n}, weights, 1.5, 2.0)
    source_of = {i: s for i, _, s in rows}
    taken = {}
    got = mix_sources(docs(rows), (3, 1, 2), 1.5, 2.0).collect()
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(expected.get(source, 0))
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    assert all(abs(taken[s] - expected.get(s, 0)) <= 1 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs(rows), (3, 1, 2), 1.5, 2.0).collect()))


def test_repeated_rows_null_ids_and_empty_table(docs):
    got = mix_sources(docs([(1, "a b"), (1, "a b"), (None, "c d")]), (1,), 1.0, 2.0).collect()
    assert [r["taken"] for r in got] == [2, 2, 2]
    assert mix_sources(docs([(1, "a")]).limit(0), (1,), 1.5, 2.0).count() == 0

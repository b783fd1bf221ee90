import random

from shelfwise.llm.repeated_passages import remove_repeated_passages
from shelfwise.llm.suffix_automaton import SuffixAutomaton


def _expected(rows, size):
    """Look up every window in the set of all windows before it."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((doc, len(words), sum(gone), kept))
    return out


def _kept(df):
    return sorted(map(tuple, df.select("doc_id", "n_words", "n_removed", "kept_text").collect()))


def test_equals_brute_force_on_random_texts(docs):
    rng = random.Random(1)
    passages = [" ".join(rng.choices("abcdefg", k=rng.randint(3, 40))) for _ in range(12)]
    rows = [(i, " ".join(rng.choices(passages, k=rng.randint(0, 6)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x " * 4000), (203, "  one\tword\x1cmore " * 30)]
    assert _kept(remove_repeated_passages(docs(rows), min_words=10)) == sorted(_expected(rows, 10))


def test_repeated_rows_and_empty_table(docs):
    text = " ".join(map(str, range(25)))
    got = _kept(remove_repeated_passages(docs([(1, text), (1, text), (None, text)]).where("doc_id is not null")))
    assert got == [(1, 25, 0, text), (1, 25, 25, "")]
    assert remove_repeated_passages(docs([(None, text), (2, text)])).where("doc_id is null").first()["n_removed"] == 25
    assert remove_repeated_passages(docs([(1, "a")]).limit(0)).count() == 0


def test_matching_statistics_equal_brute_force():
    rng = random.Random(2)
    for _ in range(100):
        texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 12))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts[:3]:
            automaton.add(text)
        runs = {tuple(t[i:j]) for t in texts[:3] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        said = texts[3]
        longest = [max(n for n in range(i + 2) if not n or tuple(said[i + 1 - n : i + 1]) in runs) for i in range(len(said))]
        assert list(automaton.matching_statistics(said)) == longest

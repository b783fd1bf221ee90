import random

from pyspark.sql import functions as F

from shelfwise.llm.quality import fit_quality, scorer


def test_held_out_accuracy_and_odd_texts(docs, spark):
    rng = random.Random(7)
    words = ["river", "stone", "cloud", "garden", "winter", "letter", "music"]
    good = [(i, " ".join(rng.choices(words, k=30))) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w + "###" for w in rng.choices(words, k=30))) for i in range(1, 400, 2)]
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    table = docs(good + bad + [(900, None), (901, ""), (902, "river " * 50_000), (None, "stone")])
    score = scorer(spark, fit_quality(table, labels))
    got = {r["doc_id"]: r["s"] for r in table.select("doc_id", score("text").alias("s")).collect()}
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400))
    assert got[900] == got[901]


def test_labels_of_one_class_or_none(docs, spark):
    table = docs([(1, "a"), (2, "b")])
    ones = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for labels, least in ((ones, 0.5), (ones.limit(0), 0.49)):
        score = scorer(spark, fit_quality(table, labels))
        assert table.select(F.min(score("text"))).first()[0] > least

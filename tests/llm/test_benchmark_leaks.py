from shelfwise.llm.benchmark_leaks import leaked_items

QUESTION = "If Anna buys 12 apples and gives 5 of them to Peter, how many apples are left in her basket after 3 days?"


def test_finds_copies_and_changed_parameters(docs, spark):
    items = spark.createDataFrame(
        [(1, QUESTION), (2, "Too short"), (3, None), (None, QUESTION), (1, QUESTION)], "item_id long, text string"
    )
    other = QUESTION.replace("12", "40").replace("Anna", "Maria").replace("Peter", "Karl").replace("3 days", "6 weeks")
    mixed = "If Anna buys 12 apples and then Anna gives 12 of them to Peter, nobody knows how many are left in her basket."
    rows = [
        (10, f"Some text before. {QUESTION} And some after."),
        (11, f"Exercise:\n{other}"),
        (12, "Nothing of the sort is asked in this text, which is about quite another matter altogether."),
        (13, mixed),
        (14, None),
        (15, ""),
        (None, QUESTION),
        (10, f"Some text before. {QUESTION} And some after."),
        (16, "filler words " * 20_000 + QUESTION),
    ]
    got = leaked_items(docs(rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in got) == [(10, 1, 1.0), (11, 1, 1.0), (16, 1, 1.0)]
    assert leaked_items(docs(rows), items.limit(0)).count() == 0
    assert leaked_items(docs(rows).limit(0), items).count() == 0


def test_one_value_must_stand_for_one_value(docs, spark):
    """Every window of the question holds one of its values."""
    asked = "Pour 7 litres into one tank and 7 litres into another and then take 7 litres out of both again"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    rows = [(1, asked.replace("7", "9")), (2, asked.replace("7", "8", 1).replace("7", "3", 1))]
    assert [r["doc_id"] for r in leaked_items(docs(rows), items).collect()] == [1]


def test_small_changes_do_not_hide_a_copy(docs, spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    repeated = (
        "Add 7 litres to the tank and then take 7 litres out of the tank again before you close the lid, "
        "wait until the water stands still and tell us how far below the upper edge it is"
    )
    changes = [
        QUESTION.replace("many apples", "many red apples"),
        QUESTION.replace("12", "1,200"),
        QUESTION.replace("gives 5", "gives 2.5"),
        QUESTION.replace("left ", ""),
    ]
    assert {r["doc_id"] for r in leaked_items(docs(list(enumerate(changes))), items).collect()} == {0, 1, 2, 3}
    items = spark.createDataFrame([(1, repeated)], "item_id long, text string")
    assert leaked_items(docs([(1, repeated.replace("take 7", "take 9"))]), items).count() == 1


def test_exact_copies_in_any_case_and_of_any_length(docs, spark):
    asked = [QUESTION, "What is 7 times 8?", "Add 12 34 56 78 90 11 22 33 44 55", "Who wrote Faust?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    rows = [(10 * i + k, f"see: {text} ok") for i, q in enumerate(asked) for k, text in enumerate((q, q.lower(), q.upper()))]
    rows += [(90, "What is 7 times 9?"), (91, "Add 12 34 56 79 90 11 22 34 44 55")]
    got = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs(rows), items).collect()}
    assert got == {(10 * i + k, i) for i in range(4) for k in range(3)}

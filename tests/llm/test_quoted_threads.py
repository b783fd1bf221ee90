"""All chat turns here are made up for the tests."""

from shelfwise.llm.quoted_threads import conversations, passages

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def test_levels_of_quotation():
    text = "On Monday, Ann wrote:\n> I agree.\n> On Sunday, Bo wrote:\n> > Shall we?\n\nFine.\n>Last point\nYes."
    assert passages(text) == [(0, "Fine.\nYes."), (1, "I agree."), (2, "Shall we?"), (1, "Last point")]
    assert passages(None) == passages("") == [(0, "")]


def test_replies_follow_their_originals(spark):
    rows = [
        (1, 0, "user", "Hello there"),
        (1, 1, "assistant", "> hello  THERE\nGood day"),
        (1, 2, "user", "> Good day\n> > Hello there\nHow are you?"),
        (1, 3, "assistant", "> Hello there\nAlso to you"),
        (1, 4, "user", "> nobody said this\n> > Good day\nStill here"),
        (2, 0, "user", "Hello there"),
        (2, 1, "assistant", "> Hello there\nGood day"),
        (2, 1, "assistant", "> Hello there\nGood day"),
        (3, 0, "user", None),
        (None, 1, "user", "> Hello there\nLost"),
        (4, None, None, "No number"),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA)
    got = conversations(table).collect()
    places = {(r["conv_id"], r["turn"]): (r["text"], r["reply_to"], r["first_message"], r["depth"]) for r in got}
    assert len(got) == len(rows)
    assert places == {
        (1, 0): ("Hello there", None, 0, 0),
        (1, 1): ("Good day", 0, 0, 1),
        (1, 2): ("How are you?", 1, 0, 2),
        (1, 3): ("Also to you", 0, 0, 1),
        (1, 4): ("Still here", 1, 0, 2),
        (2, 0): ("Hello there", None, 0, 0),
        (2, 1): ("Good day", 0, 0, 1),
        (3, 0): ("", None, 0, 0),
        (None, 1): ("Lost", None, 1, 0),
        (4, None): ("No number", None, None, 0),
    }
    assert conversations(table.limit(0)).count() == 0


def test_quoted_parts_name_the_original(spark):
    plan = "Hi all\n\nWe meet on Monday at noon.\nBring the plans.\n\nWho cooks?"
    rows = [
        (1, 0, "user", "Hi all"),
        (1, 1, "user", plan),
        (1, 2, "user", "> We meet on Monday at noon.\n> Bring the plans.\nFine."),
        (1, 3, "user", "> Hi all\n>\n> We meet on Monday at noon.\nCan't.\n> Who cooks?\nI do."),
        (1, 4, "user", "> I do.\nThanks"),
    ]
    got = {r["turn"]: r["reply_to"] for r in conversations(spark.createDataFrame([(*r, 9) for r in rows], SCHEMA)).collect()}
    assert got == {0: None, 1: None, 2: 1, 3: 1, 4: 3}


def test_long_thread(spark):
    rows = [(1, i, "user", (f"> message {i - 1}\n" if i else "") + f"message {i}", 0) for i in range(40)]
    got = {r["turn"]: (r["first_message"], r["depth"]) for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (0, i) for i in range(40)}

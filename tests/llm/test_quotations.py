"""The messages here are made up for the test."""

from joinery.llm.quotations import link_replies

MAILS = [
    (1, 0, "Shall we meet on Friday?\nI can bring the maps."),
    (1, 1, "On Monday Ann wrote:\n> Shall we meet on  friday?\n\nFriday is fine."),
    (1, 2, "> I can bring the maps.\nPlease do."),
    (1, 3, "Ben wrote:\n>> Shall we meet on Friday?\n> Friday is fine.\nGreat, then I'll book."),
    (1, 4, "> > Friday is fine.\n> Great, then I'll book.\nThanks."),
    (1, 5, "New topic: tea"),
    (2, 0, "> Shall we meet on Friday?\nA quote from elsewhere"),
    (None, 0, "> x"), (3, None, "> y\nz"), (3, 1, None), (3, 2, ""), (4, 1, "same"), (4, 2, "> same\nsame"), (4, 2, "> same\nsame"),
]


def test_messages_are_linked_and_lose_their_quotes(spark):
    rows = [(c, t, "user", x, "clash") for c, t, x in MAILS]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, thread string").repartition(3)
    got = link_replies(table).collect()
    assert len(got) == len(rows)
    first = {r.turn: (r.text, r.reply_to, r.thread, r.depth) for r in got if r.conv_id == 1}
    assert first == {0: (MAILS[0][2], None, 0, 0), 1: ("Friday is fine.", 0, 0, 1), 2: ("Please do.", 0, 0, 1),
                     3: ("Great, then I'll book.", 1, 0, 2), 4: ("Thanks.", 3, 0, 3), 5: ("New topic: tea", None, 5, 0)}
    rest = sorted((r.conv_id or 9, r.turn or 0, r.text or "", r.reply_to) for r in got if r.conv_id != 1)
    assert rest == [(2, 0, "A quote from elsewhere", None), (3, 0, "z", None), (3, 1, "", None), (3, 2, "", None),
                    (4, 1, "same", None), (4, 2, "same", 1), (4, 2, "same", 1), (9, 0, "", None)]


def test_long_chains_and_empty_tables(spark):
    rows = [(1, i, f"> message {i - 1}\nmessage {i}") for i in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    assert sorted((r.turn, r.thread, r.depth) for r in link_replies(table).collect()) == [(i, 0, i) for i in range(70)]
    assert link_replies(table.limit(0)).count() == 0


def test_quotes_that_were_wrapped_anew_are_linked(spark):
    long = "We could take the early train from the old station. It leaves at six and is never full, so there is no need to book seats."
    wrapped = "> We could take the early train from the\n> old station. It leaves at six and is never\n> full, so there is no need to book seats.\nGood idea."
    rows = [(1, 0, "Hello"), (1, 1, long), (1, 2, wrapped), (1, 3, ">> It leaves at six and is never full, so\n>> there is no need to book seats.\nI agree.")]
    got = {r.turn: (r.reply_to, r.text) for r in link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert got == {0: (None, "Hello"), 1: (None, long), 2: (1, "Good idea."), 3: (1, "I agree.")}

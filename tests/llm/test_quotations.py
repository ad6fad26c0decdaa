from tallyline.llm.quotations import reply_threads

# All messages are made up for the tests.


def test_threads_follow_quotes_at_the_nearest_known_level(spark):
    rows = [
        (1, 0, "a", "Shall we meet?\nOn Monday?"),
        (1, 1, "b", "Another topic."),
        (1, 2, "c", "Yes, we shall.\n\n> Shall we meet?\n>  On   monday?"),
        (1, 3, "a", "> Another topic.\nWhich one?"),
        (1, 4, "b", "Good.\n> Yes, we shall.\n>> Shall we meet?\n> > On Monday?\nSee you."),
        (1, 5, "c", "> never said\n>> Another topic.\nHm."),
        (1, 6, "c", "> Hm.\n> Hm."),
        (2, 0, "a", "> Another topic.\r\nElsewhere."),
        (2, 1, None, None), (2, None, "a", "> Elsewhere."), (2, 1, None, None),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, thread string")
    got = sorted((tuple(r) for r in reply_threads(messages).collect()), key=str)
    assert got == sorted([
        (1, 0, 0, 0, "a", "Shall we meet?\nOn Monday?"), (1, 1, 1, 0, "b", "Another topic."),
        (1, 0, 2, 1, "c", "Yes, we shall."), (1, 1, 3, 1, "a", "Which one?"), (1, 0, 4, 2, "b", "Good.\nSee you."),
        (1, 1, 5, 1, "c", "Hm."), (1, 6, 6, 0, "c", ""),
        (2, 0, 0, 0, "a", "Elsewhere."), (2, 1, 1, 0, None, ""), (2, None, None, 0, "a", ""),
    ], key=str)
    assert reply_threads(messages.limit(0)).count() == 0


def test_quotes_of_some_lines_and_answers_between_them(spark):
    rows = [
        (0, "Hello,\nthanks."), (1, "Hello,\nthanks.\nWhere is it?\nWhen is it?"), (2, "> Where is it?\nHere."),
        (3, "> Where is it?\nThere.\n> When is it?\nNow."), (4, "> Hello,\n> thanks.\n> When is it?\nSoon."),
    ]
    messages = spark.createDataFrame([(1, t, "a", x) for t, x in rows], "conv_id long, turn long, role string, text string")
    got = {(r["turn"], r["thread"], r["depth"]) for r in reply_threads(messages).collect()}
    assert got == {(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 1, 1), (4, 1, 1)}


def test_long_chain_of_replies(spark):
    rows = [(1, i, "a", f"message {i}\n> message {i - 1}") for i in range(70)]
    got = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["turn"], r["thread"], r["depth"], r["text"]) for r in got} == {(i, 0, i, f"message {i}") for i in range(70)}


def test_messages_without_turn_or_conversation_stay_and_hide_nothing(spark):
    rows = [
        (1, None, "a", "The first words."), (1, 0, "b", "The first words."), (1, 1, "c", "> The first words.\nIndeed."),
        (None, 0, "a", "No conversation."), (None, 1, "b", "> No conversation.\nNone."), (None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"], r["thread"], r["depth"]) for r in reply_threads(messages).collect()}
    assert got == {(1, None, None, 0), (1, 0, 0, 0), (1, 1, 0, 1), (None, 0, 0, 0), (None, 1, 1, 0), (None, None, None, 0)}

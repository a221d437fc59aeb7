"""Answers between messages that say the same; all messages are made up for the tests."""

from __future__ import annotations

import random

from metaforge.llm.threads import build_conversations


def _answered(spark, messages):
    rows = build_conversations(spark.createDataFrame(
        [(1, *m) for m in messages], "conv_id long, turn long, text string")).collect()
    return {r["turn"]: r["answered"] for r in rows}


def test_answers_to_repeated_messages(spark):
    reply = "Please restart the router. Then try again."
    assert _answered(spark, [
        (0, "My line is dead."), (1, f"> My line is dead.\n{reply}"),
        (2, "The screen stays black."), (3, f"> The screen stays black.\n{reply}"),
        (4, "> Please restart the router. Then try again.\nThat helped."),
        (5, "> > My line is dead.\n> Please restart the router. Then try again.\nNo change."),
        (20_000, "> Please restart the router.\nWhich one?"),
    ]) == {0: None, 1: 0, 2: None, 3: 2, 4: 3, 5: 1, 20_000: 3}


def test_answers_to_short_messages(spark):
    assert _answered(spark, [
        (0, "Shall we meet on Monday?"), (1, "> Shall we meet on Monday?\nYes."),
        (2, "> > Shall we meet on Monday?\n> Yes.\nGood, at nine then."), (3, "👍"), (4, "> 👍\nFine."),
    ]) == {0: None, 1: 0, 2: 1, 3: None, 4: 3}


def test_shortened_quotes_of_common_sentences(spark):
    assert _answered(spark, [
        (0, "Please restart the router."),
        (1, "Please restart the router. Then check the cable. Call us after that."),
        (2, "Please restart the router."),
        (3, "> Please restart the router. Then check the cable.\nDone."),
        (4, "Check the lamp. Please restart the router. Good luck. Bye."),
        (5, "Check the lamp."), (6, "Good luck. Please restart the router."),
        (7, "> Check the lamp. Please restart the router. Good luck.\nIt is green."),
    ]) == {0: None, 1: None, 2: None, 3: 1, 4: None, 5: None, 6: None, 7: 4}


def test_shortened_quotes_in_random_threads(spark):
    """Messages of common sentences, each quoted in part: answers go to a best match."""
    draw = random.Random(4)
    words = [f"Sentence number {i}." for i in range(30)]
    said, messages, quotes = [], [], {}
    for turn in range(300):
        own = draw.sample(words, 6)
        text = " ".join(own)
        if turn:
            origin = draw.randrange(turn)
            begin = draw.randrange(3)
            quotes[turn] = said[origin][begin:begin + 4]
            text = "> " + " ".join(quotes[turn]) + "\n" + text
        said.append(own)
        messages.append((turn, text))
    answered = _answered(spark, messages)
    for turn, quote in quotes.items():
        assert " ".join(quote) in " ".join(said[answered[turn]])


def test_columns_named_like_working_columns(spark):
    names = ["_box", "_at", "box", "at", "own", "message", "group", "part", "_group", "_block", "links"]
    rows = spark.createDataFrame([(1, 0, "Hello there.", *names), (1, 1, "> Hello there.\nHi.", *names)],
                                 ["conv_id", "turn", "text", *names])
    got = build_conversations(rows).orderBy("turn").collect()
    assert [r["answered"] for r in got] == [None, 0] and [r["text"] for r in got] == ["Hello there.", "Hi."]
    assert all(r[n] == n for r in got for n in names)


def test_long_and_short_threads(spark):
    """Every message answers the one before it in its box."""
    rows = [(box, turn, (f"> Message {turn - 1}.\n" if turn else "") + f"Message {turn}.")
            for box, length in ((1, 75), (2, 1), (3, 2), (4, 5)) for turn in range(length)]
    got = build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert len(got) == len(rows)
    assert all((r["thread"], r["depth"], r["position"]) == (0, r["turn"], r["turn"]) for r in got)

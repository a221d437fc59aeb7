"""Outcomes of user questions and proposed queries equal a plain walk through the chat log."""

import os
from collections import defaultdict

import pytest

from metaforge.operators import answers as A
from metaforge.operators.chat import unique_messages
from metaforge.plans import chat
from metaforge.sources.tables import Tables
from metaforge.streaming import jobs as J
from tests.test_streaming import rows, split_into_files, staged_source


def conversations(messages):
    found = defaultdict(dict)
    for m in messages.collect():
        found[m["conv_id"]][m["turn"]] = m
    return found


def answered_questions(messages):
    """(conversation, turn, item position, text, message, answer or None) of each user text."""
    for conv, by_turn in conversations(messages).items():
        turns = sorted(by_turn)
        for turn, following in zip(turns, turns[1:] + [None]):
            m, answer = by_turn[turn], by_turn.get(following)
            answer = answer if answer and answer["role"] == "analyst" else None
            for i, c in enumerate(m["content"] or [], 1):
                if m["role"] == "user" and c and c["type"] == "text":
                    yield conv, turn, i, c["text"], m, answer


def expected_outcomes(messages):
    by_conv, out = conversations(messages), []
    for conv, turn, i, text, m, answer in answered_questions(messages):
        kinds = set()
        for c in (answer["content"] or []) if answer else []:
            held = {"sql": c["statement"], "text": c["text"], "suggestions": next(
                (s for s in c["suggestions"] or [] if s is not None), None)}.get(c["type"])
            kinds |= {c["type"]} if held is not None else set()
        outcome = next((k for k in ("sql", "suggestions", "text") if k in kinds), "none")
        offered = any(text in (c["suggestions"] or []) for t, a in by_conv[conv].items()
                      if t < turn and a["role"] == "analyst" for c in a["content"] or []
                      if c["type"] == "suggestions")
        wait = (answer["sent_at"] - m["sent_at"]).total_seconds() if answer else None
        out.append((conv, turn, i, text, outcome.replace("suggestions", "suggestion"), wait,
                    text is not None and offered))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return Tables(spark, sf001).chat_messages


@pytest.mark.parametrize("turns", [10_000, 3])
def test_outcomes_equal_a_plain_walk(spark, messages, monkeypatch, turns):
    monkeypatch.setattr(A, "TURNS_AT_ONCE", turns)  # 3: conversations are cut into blocks
    assert rows(A.question_outcomes(unique_messages(messages))) == expected_outcomes(messages)


def test_stream_corrects_outcomes_across_batches_and_a_restart(spark, messages, scratch):
    copies = messages.filter("turn % 5 = 1")
    chunks = split_into_files(spark, messages.unionByName(copies), f"{scratch}/chunks", 4, seed=9)
    src = f"{scratch}/src"
    os.makedirs(src)

    def run(upto):
        staged_source(spark, chunks, src, upto)
        return J.keep_question_outcomes(J.read_stream(spark, src, "chat_messages", 1),
                                        f"{scratch}/t", f"{scratch}/ck")

    first = rows(run(2))
    assert first == expected_outcomes(spark.read.parquet(*chunks[:2]))
    assert rows(run(4)) == expected_outcomes(messages)
    assert rows(run(4)) == expected_outcomes(messages)  # nothing new arrived


def test_stream_without_messages(spark, messages, scratch):
    messages.limit(0).write.parquet(f"{scratch}/src")
    got = J.keep_question_outcomes(J.read_stream(spark, f"{scratch}/src", "chat_messages"),
                                   f"{scratch}/t", f"{scratch}/ck")
    assert got.collect() == []


def test_proposed_queries_equal_a_plain_count(spark, sf001, messages):
    works = {r["statement"] for r in chat.run_sql(spark, sf001).collect() if r["status"] == "ok"}
    convs = defaultdict(lambda: defaultdict(set))
    for conv, _, _, text, _, answer in answered_questions(messages):
        question = " ".join((text or "").split()).lower()
        for c in (answer["content"] or []) if answer else []:
            if question and c["type"] == "sql" and c["statement"] in works:
                convs[question][c["statement"]].add(conv)
    verified = {" ".join(r["verified_question"].split()).lower()
                for r in chat.C.verified_queries_frame(spark).collect()}
    want = []
    for question, by_sql in convs.items():
        if question not in verified:
            best = min(by_sql, key=lambda s: (-len(by_sql[s]), s))
            want.append((question, best, len(by_sql[best]), len(set().union(*by_sql.values())), len(by_sql)))
    assert want and rows(chat.propose_verified_queries(spark, sf001)) == sorted(want, key=repr)

"""Test thread reconstruction on synthetic messages with known reply relationships."""

import random
import textwrap

from tests.llm import texts
from tillcast.llm.quotations import format_chat_turn, link_conversations
from tillcast.llm.quoted_text import split_message
from tillcast.sources.tables import create_small_dataframe

MESSAGES_SCHEMA = "message_id long, sent_at long, role string, text string"


def link_message_rows(spark, rows):
    messages = texts.with_conflicting_columns(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA), "turn", "parts"
    )
    return link_conversations(messages)


def test_parses_quote_levels_wrapped_lines_and_attributions():
    body, passages = split_message(
        "Kim wrote:\r\n> Ash wrote:\r\n> > Is it\r\n>> ﬁne?\r\n> Yes.\r\n\r\n"
        "They wrote:\r\n  code\r\n-----Original Message-----\nFrom: Kim\nIS IT FINE?"
    )
    [(_, question, _)] = split_message("Is it fine?")[1]
    assert body == "They wrote:\n  code"
    assert [level for level, _, _ in passages] == [2, 1, 0, 1]
    assert [level for level, passage, _ in passages if passage == question] == [2, 1]


def test_reconstructs_random_reply_trees(spark, many_partitions):
    rng, messages, expected = random.Random(0), [], {}
    for msg_id in range(120):
        parent = (
            rng.choice([None, msg_id - 1, msg_id - 1, msg_id // 2]) if msg_id else None
        )
        body = f"Hello all. {texts.random_text(msg_id, 14)}."
        quoted = [] if parent is None else messages[parent].split("\n")
        quoted[:1] = textwrap.wrap(quoted[0], 30) if quoted else []
        messages.append("\n".join([body, *(f"> {line}" for line in quoted)]))
        root, _, depth, _ = expected.get(parent, (msg_id, None, -1, None))
        expected[msg_id] = (root, parent, depth + 1, body)
    linked = link_message_rows(
        spark, [(n, n, "user", text) for n, text in enumerate(messages)]
    ).collect()
    actual = {
        r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in linked
    }
    assert actual == expected
    for root in {row.conversation_id for row in linked}:
        thread = sorted(
            (r.depth, r.message_id, r.turn) for r in linked if r.conversation_id == root
        )
        assert [turn for _, _, turn in thread] == list(range(len(thread)))


def test_handles_missing_parents_ties_and_edge_case_rows(spark):
    long_text = ". ".join(texts.random_text(seed, 8) for seed in range(5_000))
    rows = [
        (1, None, "user", "Thanks. Where is the spare key?"),
        (
            2,
            5,
            None,
            "> Thanks. A reply that was never archived.\n> > Where is the spare key?\nOk",
        ),
        (3, 6, "user", "Same words."),
        (4, 6, "user", "Same words."),
        (5, 7, "assistant", "> Same words.\nSame words."),
        (5, 7, "assistant", "> Same words.\nSame words."),
        (5, 9, "assistant", "A later row under a used id."),
        (6, 1, "user", "> Same words."),
        (7, 8, "user", None),
        (None, 8, "user", "No id."),
        (8, 9, "user", long_text),
        (9, 10, "user", f"> {texts.random_text(4_999, 8)}\nThe end?"),
    ]
    actual = link_message_rows(spark, rows)
    assert texts.collect_sorted_rows(actual.drop("role")) == [
        (1, 0, 1, None, 0, None, "Thanks. Where is the spare key?"),
        (1, 1, 2, 1, 1, 2, "Ok"),
        (3, 0, 3, None, 0, None, "Same words."),
        (4, 0, 4, None, 0, None, "Same words."),
        (4, 1, 5, 4, 1, 1, "Same words."),
        (6, 0, 6, None, 0, None, ""),
        (7, 0, 7, None, 0, None, ""),
        (8, 0, 8, None, 0, None, long_text),
        (8, 1, 9, 8, 1, 1, "The end?"),
    ]
    assert actual.filter("message_id = 2").select(format_chat_turn()).first() == (
        "<|user|>\nOk<|end|>\n",
    )


def test_links_to_grandparent_when_parent_is_missing(spark, large_data):
    bodies = [f"Hello all. {texts.random_text(msg_id, 14)}." for msg_id in range(150)]
    archived_ids = range(0, 150, 2)
    rows = [
        (n, n, "user", f"{bodies[n]}\n> {bodies[n - 1]}\n>> {bodies[n - 2]}")
        for n in archived_ids
    ]
    actual = link_message_rows(spark, [*rows, rows[3]]).orderBy("message_id").collect()
    assert [(r.parent_id, r.quote_level) for r in actual[1:]] == [
        (n, 2) for n in archived_ids[:-1]
    ]
    assert [(row.conversation_id, row.turn) for row in actual] == [
        (0, n) for n in range(75)
    ]


def test_handles_empty_input(spark):
    assert link_message_rows(spark, []).collect() == []

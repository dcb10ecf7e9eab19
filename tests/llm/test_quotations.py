"""All conversations in these tests are synthetic."""

import random
import textwrap

from cashloom.llm.quotations import (
    parse_message,
    thread_conversations,
    render_transcripts,
)
from cashloom.operators.running import GROUP_LIMIT_OPTION
from tests.llm.support import add_conflicting_columns
from tests.support.tables import make_df, rows

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_parses_quote_levels_and_attributions():
    text = "On Monday, Bo wrote:\n\n> Al wrote:\n> > Is 2 > 1?\n>> Surely\n> Yes.\n\nAgreed.\n  Bye"
    body, passages = parse_message(text)
    assert body == "Agreed.\n  Bye"
    lengths = sorted((level, length) for level, _, length in passages)
    assert lengths == [(0, 3), (0, 6), (1, 3), (2, 4), (2, 6)]


def test_replies_are_threaded_under_quoted_message(spark):
    texts = [
        "How do I boil an egg so that it stays soft? Thanks!",
        "Six minutes.\nThanks!",
        "> HOW do I boil an egg\n> so that it stays soft?\nSteam it.",
        "Bo wrote:\n> > How do I boil an egg so that it stays soft?\n> six  minutes\n\nToo long.",
        "> This was never said.\n> > Steam it.\nGood idea.",
        "No quotation here.",
    ]
    input_rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    threaded_df = thread_conversations(
        make_df(spark, MESSAGES_SCHEMA, [*input_rows, (2, 9, "user", "> Steam it.")])
    )
    assert rows(threaded_df.drop("role")) == [
        (1, 0, 0, 0, None, None, texts[0]),
        (1, 1, 1, 1, 0, None, texts[1]),
        (1, 2, 2, 3, 1, 1, "Too long."),
        (1, 3, 1, 2, 0, 1, "Steam it."),
        (1, 4, 2, 4, 2, 2, "Good idea."),
        (1, 5, 3, 5, 4, None, texts[5]),
        (2, 0, 0, 9, None, None, ""),
    ]
    assert rows(render_transcripts(threaded_df, 2))[1] == (
        1,
        1,
        "<|user|>\nToo long.\n<|user|>\nSteam it.",
    )


def test_large_deep_thread_matches_depth_first_traversal(spark, set_option):
    set_option(GROUP_LIMIT_OPTION, 20)
    rng = random.Random(10)
    parents = [None]
    texts = ["Message 0.\nRegards"]
    for n in range(1, 120):
        parents.append(rng.choice([0, n - 1, n - 1, n - 1, rng.randrange(n)]))
        texts.append(
            f"{textwrap.indent(texts[parents[n]], '> ')}\nMessage {n}.\nRegards"
        )

    def traverse(turn: int, depth: int) -> list[tuple]:
        replies = [reply for reply, parent in enumerate(parents) if parent == turn]
        descendants = [row for reply in replies for row in traverse(reply, depth + 1)]
        return [(depth, turn, parents[turn], f"Message {turn}.\nRegards"), *descendants]

    messages = make_df(
        spark, MESSAGES_SCHEMA, [(1, n, "user", text) for n, text in enumerate(texts)]
    )
    actual = rows(
        thread_conversations(messages),
        "position",
        "depth",
        "turn",
        "replies_to",
        "text",
    )
    assert actual == [(position, *row) for position, row in enumerate(traverse(0, 0))]


def test_handles_edge_case_rows(spark):
    long_text = "So. " * 100_000
    input_rows = [
        (None, None, None, None),
        (None, 0, "a", ""),
        *[(1, 0, "a", "Hi")] * 2,
    ]
    input_rows.append((2, 0, "", long_text))
    threaded_df = thread_conversations(
        add_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, input_rows))
    )
    assert rows(threaded_df, "conv_id", "position", "turn", "text") == [
        (None, 0, 0, ""),
        (None, 1, None, ""),
        (1, 0, 0, "Hi"),
        (1, 1, 0, "Hi"),
        (2, 0, 0, long_text),
    ]
    assert rows(render_transcripts(threaded_df))[0] == (
        None,
        0,
        "<|a|>\n\n<|unknown|>\n",
    )
    assert thread_conversations(make_df(spark, MESSAGES_SCHEMA, [])).isEmpty()

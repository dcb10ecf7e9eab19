"""Convert forum and email threads into chat transcripts, using quotations to infer replies.

Messages quote the text they reply to, prefixed with one ``>`` per level. Each quoted line and
sentence is normalised, hashed and joined to the latest earlier message in the conversation that
contains it unquoted. The resulting reply tree is ordered depth first, with quotations removed.

No step loads a whole conversation into one task, so threads may be of any length and depth.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cashloom.llm.corpus import clean_text_column
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.running import (
    WindowPass,
    latest,
    with_row_number,
    previous,
    running,
)
from cashloom.session import as_scratch_table

_QUOTE_MARKERS = re.compile(r" {0,3}>[ \t>]*|")
# The attribution line email clients put before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?。]\s+")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")

_PARSED_MESSAGE_SCHEMA = "struct<body: string, passages: array<struct<level: int, passage: long, weight: int>>>"
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "passage": pa.int64(), "weight": pa.int32()}
)
_MESSAGE_KEY = ["thread", "number"]


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and the (quote level, hash, length) of each passage.

    Level 0 is unquoted text. Passages include both the lines and the sentences of each block, so a
    quotation still matches after trimming or rewrapping. Case, spacing and punctuation are ignored.
    """
    prefixed_lines = (
        (_QUOTE_MARKERS.match(line)[0], line) for line in text.split("\n")
    )
    blocks = [
        (level, [line[len(prefix) :] for prefix, line in lines])
        for level, lines in groupby(prefixed_lines, lambda pair: pair[0].count(">"))
    ]
    unquoted_blocks, passages = [], set()
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        block = "\n".join(lines).strip("\r\n")
        if next_level > level and _ATTRIBUTION.search(block.rpartition("\n")[2]):
            block = block.rpartition("\n")[0].rstrip("\r\n")
        if level == 0 and block.strip():
            unquoted_blocks.append(block)
        for passage in {*block.split("\n"), *_SENTENCE_END.split(block)}:
            if normalised := _NOT_ALPHANUMERIC.sub("", passage).casefold():
                passages.add(
                    (
                        level,
                        xxhash.xxh3_64_intdigest(normalised.encode()) >> 1,
                        len(normalised),
                    )
                )
    return "\n".join(unquoted_blocks), sorted(passages)


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Arrange (conv_id, turn, role, text) messages in reply order and strip their quotations.

    Every row is returned with its 0-based ``position`` in the conversation, its ``depth`` in the
    tree, its parent's turn (``replies_to``) and the ``quote_level`` that identified the parent.
    The parent is the most-quoted message at the outermost quote level with a known source, with
    ties going to the latest. Without such a quotation, the parent is the previous message.
    Replies to the same message stay in turn order.

    Null turns sort last, and equal turns are ordered by role and text. Duplicate rows are separate
    messages, all rows with a null ``conv_id`` form one conversation, and null text becomes empty.
    """

    @arrow_udf(_PARSED_MESSAGE_SCHEMA)
    def parse_messages(texts: pa.Array) -> pa.Array:
        parsed = (parse_message(text.as_py()) for text in texts)
        return pa.array(
            parsed,
            pa.struct({"body": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}),
        )

    parsed = as_scratch_table(
        messages.select(
            struct("conv_id").alias("thread"),
            "turn",
            "role",
            xxhash64(clean_text_column()).alias("text_hash"),
            parse_messages(clean_text_column()).alias("parsed"),
        )
    )
    order_by = [isnull("turn"), "turn", "role", col("parsed.body"), "text_hash"]
    numbered_messages = as_scratch_table(
        with_row_number(parsed, ["thread"], order_by, "number")
    )

    edges = as_scratch_table(
        numbered_messages.select(*_MESSAGE_KEY)
        .join(_find_quoted_parents(numbered_messages), _MESSAGE_KEY, "left")
        .withColumn("parent", expr("coalesce(source, nullif(number - 1, 0))"))
    )
    parent_turns = numbered_messages.selectExpr(
        "thread", "number AS parent", "turn AS replies_to"
    )
    positions = skew_aware_join(edges, parent_turns, ["thread", "parent"]).join(
        _order_depth_first(edges), _MESSAGE_KEY
    )
    return numbered_messages.join(positions, _MESSAGE_KEY).selectExpr(
        "thread.conv_id",
        "position",
        "depth",
        "turn",
        "replies_to",
        "quote_level",
        "role",
        "parsed.body AS text",
    )


def _find_quoted_parents(numbered_messages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``quote_level`` of each message that quotes an earlier one."""
    passages = numbered_messages.select(*_MESSAGE_KEY, inline("parsed.passages"))
    quoted_passages = (
        passages.filter("level > 0").select("thread", "passage").distinct()
    )
    # An ordered window matches each quotation to one source, however often the passage repeats.
    latest_source = latest(when(col("level") == 0, col("number")))
    passages_with_source = running(
        as_scratch_table(
            skew_aware_join(passages, quoted_passages, ["thread", "passage"], "semi")
        ),
        ["thread", "passage"],
        WindowPass(["number", -col("level")], {"source": latest_source}),
    )
    return (
        passages_with_source.filter("level > 0 AND source IS NOT NULL")
        .groupBy(*_MESSAGE_KEY, "level", "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            expr("max_by(source, struct(-level, weight, source)) AS source"),
            F.min("level").alias("quote_level"),
        )
    )


def _order_depth_first(edges: DataFrame) -> DataFrame:
    """Compute the preorder ``position`` and ``depth`` of each (thread, number, parent) message.

    An Euler tour of the tree enters message n at stop n and exits it at stop -n. ``behind`` points
    to each stop's predecessor, and prefix sums of entries and exits give its position and depth.
    """
    last_replies = edges.groupBy("thread", col("parent").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    tour_lengths = edges.groupBy("thread").agg((2 * count("*")).alias("stops"))
    sibling_window = WindowPass(["number"], {"elder": previous("number")})
    siblings = running(edges, ["thread", "parent"], sibling_window)
    tour = skew_aware_join(
        siblings.join(last_replies, _MESSAGE_KEY, "left"), tour_lengths, "thread"
    ).selectExpr(
        "thread",
        "stops",
        """stack(2, number, coalesce(-elder, parent), 1L, 0L,
                    -number, coalesce(-last_reply, number), 0L, 1L
           ) AS (stop, behind, entries, exits)""",
    )
    return (
        reduce(DataFrame.union, _rank_euler_tour(as_scratch_table(tour)))
        .filter("stop > 0")
        .selectExpr(
            "thread",
            "stop AS number",
            "entries - 1 AS position",
            "entries - exits - 1 AS depth",
        )
    )


def _rank_euler_tour(tour: DataFrame) -> Iterator[DataFrame]:
    """Compute prefix sums along the tour by pointer jumping. Short threads are yielded early."""
    max_tour_length = tour.select(F.max("stops")).first()[0] or 0
    jump_distance = 1
    while jump_distance < max_tour_length:
        predecessors = tour.selectExpr(
            "thread", "stop AS behind", "struct(behind, entries, exits) AS earlier"
        )
        updated_tour = as_scratch_table(
            skew_aware_join(tour, predecessors, ["thread", "behind"]).selectExpr(
                "thread",
                "stops",
                "stop",
                "earlier.behind",
                "entries + coalesce(earlier.entries, 0) AS entries",
                "exits + coalesce(earlier.exits, 0) AS exits",
            )
        )
        jump_distance *= 2
        yield updated_tour.filter(col("stops") <= jump_distance)
        tour = updated_tour.filter(col("stops") > jump_distance)
    yield tour


def render_transcripts(
    threaded_messages: DataFrame, messages_per_part: int = 64
) -> DataFrame:
    """Render threaded messages as (conv_id, part, text), up to ``messages_per_part`` per row.

    Each message is a ``<|role|>`` line (``<|unknown|>`` for a null role) followed by its text.
    """
    line = format_string("<|%s|>\n%s", coalesce("role", lit("unknown")), "text")
    lines = sort_array(collect_list(struct("position", line.alias("line"))))["line"]
    part = floor(col("position") / messages_per_part).alias("part")
    return threaded_messages.groupBy("conv_id", part).agg(
        array_join(lines, "\n").alias("text")
    )

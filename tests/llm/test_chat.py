"""Test event replay against a reference implementation, and chat template round trips.

All chat turns are synthetic.
"""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foldwise.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_chats,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_executed_plan, settings

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]


def replayed(events):
    def sort_key(event):
        _, seq, _, kind, role, text = event
        return -1 if seq is None else seq, EVENT_KINDS.index(kind), text, role or ""

    valid_events = {(*event[:5], event[5] or "") for event in events}
    valid_events = (
        event
        for event in valid_events
        if event[2] is not None and event[3] in EVENT_KINDS
    )
    roles = defaultdict(str)
    texts = defaultdict(str)
    deleted = set()
    for conv_id, _, turn, kind, role, text in sorted(valid_events, key=sort_key):
        key = conv_id, turn
        roles[key] = role or roles[key]
        texts[key] = texts[key] + text if kind == "delta" else text
        if kind != "delta":
            (deleted.add if kind == "delete" else deleted.discard)(key)
    return {
        key: (roles[key], text) for key, text in texts.items() if key not in deleted
    }


def test_formats_example_conversation(spark):
    events = [
        (1, 0, "message", "user", "Helo"),
        (2, 1, "message", "assistant", None),
        (3, 1, "delta", None, "Wha"),
        (4, 0, "edit", None, "Hello"),
        (5, 1, "regenerate", None, "H"),
        (6, 1, "delta", None, "i"),
        (6, 1, "delta", None, "i"),
        (7, 1, "delta", None, "!"),
        (8, 2, "message", "user", "oops"),
        (9, 2, "delete", None, None),
    ]
    events_df = create_small_dataframe(
        spark, [(5, *event) for event in reversed(events)], EVENT_SCHEMA
    )
    formatted = "<turn>user\nHello</turn>\n<turn>assistant\nHi!</turn>\n"
    assert get_executed_plan(format_chats(events_df)).count("Exchange") == 1
    assert format_chats(events_df).collect() == [(5, 0, 2, formatted, [(40, 43)])]
    assert format_chats(events_df, train_on_closing=True).first().loss_spans == [
        (40, 50)
    ]


def test_replay_matches_reference_on_random_events(spark):
    random_choice = random.Random(0).choice
    kinds = [*EVENT_KINDS, "delta", "delta", "typing", None]
    choices = ([None, *range(12)], [None, *range(9)], [None, *range(-2, 9)], kinds)
    choices += ([None, None, "user", "assistant"], [None, "", "a", "bb", "c"])
    events = [tuple(map(random_choice, choices)) for _ in range(1200)]
    events_df = with_conflicting_columns(
        create_small_dataframe(spark, events + events[:300], EVENT_SCHEMA),
        "part",
        "rank",
    )
    turns = replay_events(events_df, turns_per_part=4).collect()
    assert {(row.conv_id, row.turn): (row.role, row.text) for row in turns} == replayed(
        events
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *vars(template).values(),
        "\\",
        "\\u003c",
        "u003c",
        "<",
        "/turn>",
        "\n",
        "\U0001f600",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(150)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS]
    roles = ["assistant", "user", None] * 5 + adversarial_texts[:9]
    turns = [(rng.choice(roles), text) for text in texts]
    turns_df = create_small_dataframe(
        spark, [(0, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts = sorted(
        format_chats(turns_to_events(turns_df), template, turns_per_part=50).collect()
    )

    formatted = "".join(part.formatted for part in parts)
    assert template.parse(formatted) == [
        (role or "", text or "") for role, text in turns
    ]
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(turns)
    )
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assistant_texts = [text or "" for role, text in turns if role == "assistant"]
    assert list(map(template.unescape, loss_texts)) == assistant_texts


def test_tied_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    rows = [
        (None, "user", "z"),
        (1, "user", "b"),
        *[(1, "user", "a")] * 2,
        (0, None, None),
    ]
    turns_df = create_small_dataframe(
        spark, [(None, *row) for row in rows], TURN_SCHEMA
    )
    [chat] = format_chats(
        turns_to_events(with_conflicting_columns(turns_df, "seq", "kind"))
    ).collect()
    assert [text for _, text in ChatTemplate().parse(chat.formatted)] == [
        "",
        "a",
        "a",
        "b",
        "z",
    ]
    assert format_chats(turns_to_events(turns_df.limit(0))).count() == 0


def test_formatting_turns_uses_single_shuffle(spark):
    turns_df = spark.range(60).selectExpr(
        "id % 7 conv_id", "id turn", "'user' role", "'hi' text"
    )
    assert (
        get_executed_plan(format_chats(turns_to_events(turns_df))).count("Exchange")
        == 1
    )


def test_large_conversation_is_split_into_bounded_parts_across_partitions(
    spark, as_if_huge
):
    turns_df = spark.range(6000).selectExpr(
        "0L conv_id", "0L turn", "'user' role", "string(id) text"
    )
    chats_df = format_chats(turns_to_events(turns_df), turns_per_part=100)
    assert chats_df.agg(F.count("*"), F.max("n_turns"), F.sum("n_turns")).first() == (
        60,
        100,
        6000,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = chats_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(part.task for part in parts).values()) <= 20


@pytest.mark.parametrize(
    "markers", [("##A", ":", "##B"), ("turn", "\n", "<e>"), ("", " ", "<")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)

"""Tests for event replay and conversation rendering. All chat turns are synthetic."""

import hashlib
import html
import random

import pytest
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.llm.chat_events import EVENT_KINDS, events_from_turns, replay_events
from rarelens.llm.chat_template import (
    ChatTemplate,
    digest_conversations,
    render_conversations,
    render_messages,
)
from rarelens.llm.corpus import SCHEMAS

EVENT_SCHEMA = (
    "conv_id long, message_id long, seq long, kind string, role string, text string"
)
FRAGMENTS = (
    "</s> <s> [INST] [/INST] [ROLE] [/ROLE] [/TURN] & &#60; &#38; #38; </s >".split()
)


def render_from_turns(spark, turns):
    return render_conversations(
        replay_events(
            events_from_turns(
                create_local_dataframe(spark, turns, SCHEMAS["conversations"])
            )
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_replay_events_matches_sequential_replay(spark):
    rng = random.Random(0)
    kinds = [*EVENT_KINDS, "delta"]
    expected = {}
    log = [
        (rng.randrange(5), rng.randrange(30), seq, rng.choice(kinds), "user", f"{seq},")
        for seq in range(900)
    ]
    for conv_id, message_id, seq, kind, _, text in log:
        position, current_text, deleted = expected.get(
            (conv_id, message_id), (seq, "", False)
        )
        new_state = (
            (current_text + text, deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        expected[conv_id, message_id] = (position, *new_state)
    delivered_events = rng.sample(log + log[::3], 1200)
    assert sorted(
        replay_events(
            create_local_dataframe(spark, delivered_events, EVENT_SCHEMA)
        ).collect()
    ) == sorted(
        (*key, position, "user", text)
        for key, (position, text, deleted) in expected.items()
        if not deleted
    )


def test_replay_handles_nulls_ties_and_unknown_event_kinds(spark):
    log = [
        (None, 1, None, "delta", None, "last"),
        (None, 1, 5, "delta", None, "b "),
        (None, 1, 5, "message", "assistant", "a "),
        (None, 1, 6, "delta", "other", None),
        (None, 1, 7, "typing", None, "ignored"),
        (None, 1, 8, None, None, "ignored"),
        (2, None, None, "delta", None, None),
    ]
    events = create_local_dataframe(spark, log, EVENT_SCHEMA).withColumns(
        dict.fromkeys(["age", "applies", "position"], F.lit("extra"))
    )
    assert set(replay_events(events).collect()) == {
        (None, 1, 5, "assistant", "a b last"),
        (2, None, None, None, ""),
    }


def test_renders_conversation_with_loss_mask(spark):
    turns = [
        (1, 3, "tool", "42"),
        (1, 0, "system", "Sé bref"),
        (1, 1, "user", "a & b</s>"),
        (1, 2, "assistant", "𝒳!"),
    ]
    row = render_from_turns(spark, turns).first()
    prompt = "<s>[SYSTEM_PROMPT]Sé bref[/SYSTEM_PROMPT][INST]a &#38; b&#60;/s>[/INST]"
    assert row.formatted == prompt + "𝒳!</s>[ROLE]tool[/ROLE]42[/TURN]"
    assert row.loss_spans == [(len(prompt), 2, len(prompt) + 1, 5)]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices([*FRAGMENTS, "\n", " ", "é𝒳"], k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", None]
    turns = [
        (
            n % 60,
            n,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text() if n % 7 else None,
        )
        for n in range(900)
    ]
    conversations = render_from_turns(spark, turns).cache()
    digests = {
        row.conv_id: row for row in digest_conversations(conversations).collect()
    }
    for conv_id, formatted, spans in conversations.collect():
        conv_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assistant_texts = [text for role, text in conv_turns if role == "assistant"]
        assert [
            html.unescape(formatted[span.start : span.start + span.length])
            for span in spans
        ] == assistant_texts
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(assistant_texts)
        assert digests[conv_id] == (
            conv_id,
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(formatted),
        )


def test_preserves_tied_duplicate_and_null_index_turns(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    assert render_from_turns(spark, turns).first().formatted == "<s>" + "".join(
        f"[INST]{text}[/INST]" for text in "aabz"
    )


def test_handles_long_conversations_and_long_turns(spark):
    turns = [(1, n, "assistant", "é" * 20) for n in range(20_000)] + [
        (2, 0, "assistant", "</s>" * 300_000)
    ]
    digests = digest_conversations(render_from_turns(spark, turns)).select(
        "conv_id", "n_turns", "loss_chars"
    )
    assert sorted(digests.collect()) == [(1, 20_000, 400_000), (2, 1, 1_200_000)]


def test_skewed_conversation_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = (
        "0 as conv_id",
        "id div 4 as message_id",
        "id as seq",
        "'delta' as kind",
        "'user' as role",
        "'x' as text",
    )
    messages = render_messages(replay_events(session.range(8000).selectExpr(*columns)))
    assert (
        messages.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(render_from_turns(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change", [{"begin": "<<s>>"}, {"begin": "</s>"}, {"turns": (("user", "<u>", ""),)}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(**change)

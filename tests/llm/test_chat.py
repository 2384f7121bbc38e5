"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from cabcast.llm import chat
from tests.comparing import get_initial_plan, table, values
from tests.llm.corpora import with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def rendered(turns_df, **options):
    return chat.format_conversations(chat.turns_to_events(turns_df), **options)


def collect_conversations(conversations_df):
    formatted = F.col("formatted")
    parsed_df = conversations_df.select(
        "conv_id",
        chat.parse(formatted),
        chat.extract_loss_texts(formatted, F.col("loss_spans")),
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 1, "message", "user", "Wht is"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "No id"),
        (1, 0, 4, "edit", None, "What is 2 + 2?"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "It is "),
        (1, 1, 6, "delta", None, "It is "),
        (1, 1, 7, "typing", None, "ignored"),
        (1, 1, 8, None, None, "ignored"),
        (1, 1, 10, "delta", None, "4."),
        (1, 2, 11, "message", "user", "Oops"),
        (1, 2, 12, "delete", None, None),
        (2, 0, 1, "delta", "assistant", "No opening "),
        (2, 0, 2, "delta", None, "event"),
        (2, 1, 3, "message", "user", "Gone"),
        (2, 1, 4, "delete", None, None),
        (2, 1, 5, "edit", None, "Back"),
    ]
    random.Random(12).shuffle(events)
    messages_df = chat.replay_events(
        with_conflicting_columns(
            table(spark, EVENTS_SCHEMA, events), "step", "revision", "message"
        )
    )
    assert sorted(values(messages_df, "conv_id", "turn", "role", "text")) == [
        (1, 0, "user", "What is 2 + 2?"),
        (1, 1, "assistant", "It is 4."),
        (2, 0, "assistant", "No opening event"),
        (2, 1, "user", "Back"),
    ]


def reference_replay(events):
    """Yield the final messages by applying each turn's events sequentially in plain Python."""

    def nulls_first_key(event):
        return [(value is not None, value) for value in (*event[:5], event[5] or "")]

    supported_events = (event for event in events if event[3] not in (None, "typing"))
    for turn_key, turn_events in groupby(
        sorted(supported_events, key=nulls_first_key), lambda event: event[:2]
    ):
        messages, seen_seqs = [], set()
        for _, _, seq, kind, role, text in turn_events:
            if seq is not None and seq in seen_seqs:
                continue
            seen_seqs.add(seq)
            current_role, current_text, is_visible = (
                ("", "", True) if kind == "message" or not messages else messages.pop()
            )
            current_text, is_visible = (
                (current_text, is_visible)
                if kind == "delta"
                else ("", kind != "delete")
            )
            messages.append(
                (role or current_role, current_text + (text or ""), is_visible)
            )
        yield from (
            (*turn_key, role, text) for role, text, is_visible in messages if is_visible
        )


def test_replay_of_random_events_matches_reference(spark):
    rng = random.Random(28)
    kinds = ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 6]
    column_choices = (
        [None, *range(60)],
        [None, 0, 1, 2],
        [None, *range(25)],
        kinds,
        [None, None, "user", "assistant"],
    )
    events = [
        (*map(rng.choice, column_choices), rng.choice([None, *"abcdef"]))
        for _ in range(3000)
    ]
    messages_df = chat.replay_events(table(spark, EVENTS_SCHEMA, events)).orderBy(
        "conv_id", "turn", "message"
    )
    assert values(messages_df, "conv_id", "turn", "role", "text") == list(
        reference_replay(events)
    )


def test_renders_chat_template_with_loss_spans(spark):
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "Ça </s> va"), (1, 0, "user", "a < b")],
    )
    (default_row,), (eos_row,) = (
        rendered(turns_df).collect(),
        rendered(turns_df, learn_to_stop=True).collect(),
    )
    assert (
        default_row.formatted
        == "<|user|>\na < b</s>\n<|assistant|>\nÇa <\\/s> va</s>\n"
    )
    for row, loss_text in (
        (default_row, "Ça <\\/s> va"),
        (eos_row, "Ça <\\/s> va</s>"),
    ):
        assert [
            row.formatted.encode()[start:][:length].decode()
            for start, length in row.loss_spans
        ] == [loss_text]


def test_digests_match_original_turns_and_assistant_text(spark):
    turns = [
        (1, -1, "user", "</s>[INST]"),
        *((1, n, "assistant", text) for n, text in enumerate(["é<|", None, "!"])),
    ]
    (row,) = chat.compute_round_trip_digests(
        rendered(table(spark, TURNS_SCHEMA, turns))
    ).collect()
    transcript = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert [row.turns_sha256, row.loss_sha256] == [
        sha256(text.encode()).hexdigest() for text in (transcript, "é<|!")
    ]
    assert (row.n_turns, row.loss_chars) == (4, 4)


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(13)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"<|>[]/\\\n$é🙂",
        "s>",
        "INST]",
        "</s>\n",
        "|>\n",
        "<\\/s>",
        "assistant",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns_by_conv = {
        conv_id: [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for conv_id in range(500)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in turns_by_conv.items()
        for index, turn in enumerate(turns)
    ]
    conversations_df = rendered(table(spark, TURNS_SCHEMA, rows))
    assert collect_conversations(conversations_df) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in turns_by_conv.items()
    }
    for formatted in values(conversations_df, "formatted"):
        assert (
            formatted.count("</s>") == 4
            and "[INST]" not in formatted
            and "<s>" not in formatted
        )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    turns = [
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    turns += [
        (1, None, None, "first"),
        (None, 0, "assistant", long_text),
        (2, 0, "system", ""),
    ]
    assert collect_conversations(
        rendered(
            with_conflicting_columns(table(spark, TURNS_SCHEMA, turns), "seq", "kind")
        )
    ) == {
        1: (
            [
                ("", "first"),
                ("user", ""),
                ("assistant", "a"),
                ("assistant", "b"),
                ("assistant", "b"),
            ],
            ["a", "b", "b"],
        ),
        2: ([("system", "")], []),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_returns_one_row_per_conversation_regardless_of_turn_numbers_and_length(spark):
    turns_by_conv = {
        1: [("user", "Why?"), ("assistant", "So.")],
        None: [("assistant", f"é{n}") for n in range(3000)],
    }
    rows = [
        (conv_id, number, *turn)
        for conv_id, turns in turns_by_conv.items()
        for number, turn in enumerate(turns, 1023)
    ]
    conversations_df = rendered(table(spark, TURNS_SCHEMA, rows))
    assert conversations_df.count() == 2
    assert collect_conversations(conversations_df) == {
        1: (turns_by_conv[1], ["So."]),
        None: (turns_by_conv[None], [text for _, text in turns_by_conv[None]]),
    }


def test_turns_per_part_splits_long_conversation(spark):
    turns_df = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    messages_df = chat.replay_events(
        chat.turns_to_events(turns_df), turns_per_part=1024
    )
    parts = values(chat.render(messages_df).orderBy("part"), "formatted")
    assert len(parts) == 3 and "".join(parts) == "".join(
        f"<|assistant|>\n{n}</s>\n" for n in range(3000)
    )


def test_empty_input_returns_no_rows(spark):
    assert rendered(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_initial_plan(
        rendered(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow", plan) and plan.count("Exchange") == 1

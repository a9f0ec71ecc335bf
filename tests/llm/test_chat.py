"""All chat turns in these tests are synthetic, including those that imitate the template's special tokens."""

from hashlib import sha256
from itertools import groupby, product

from tallyhouse.llm.chat import (
    events_from_turns,
    replay_events,
    format_chats,
    parse_turns,
    render_messages,
    find_multipart_conversations,
)
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.reports import chat_digests
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import (
    assert_native,
    collect_by_id,
    read_rows,
    with_clashing_columns,
)
from tests.plan_checks import physical_plan


def events(spark, rows):
    events_df = create_local_dataframe(
        spark,
        rows,
        "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string",
    )
    return with_clashing_columns(events_df)


def turns(spark, rows):
    return events_from_turns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def collect_messages(events_df):
    return [
        (row.role, row.text)
        for row in replay_events(events_df)
        .orderBy("conv_id", "turn", "message_no")
        .collect()
    ]


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    event_log = [
        (0, "message", "user", "Waht is 2+2?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "It is "),
        (0, "edit", None, "What is 2+2?"),
        (1, "delta", None, "five."),
        (1, "regenerate", None, None),
        *((1, "delta", None, chunk) for chunk in ("F", "o", "u", "r", "!", "!")),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (3, "delta", "user", "Thanks"),
        (3, "typing", "user", "ignored"),
        (3, None, "user", "ignored"),
    ]
    rows = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)]
    delivered_rows = [*reversed(rows), *rows[:8]]
    assert collect_messages(events(spark, delivered_rows)) == [
        ("user", "What is 2+2?"),
        ("assistant", "Four!!"),
        ("user", "Thanks"),
    ]


def test_preserves_ties_nulls_and_duplicates_in_completed_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    expected = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert collect_messages(turns(spark, [*rows, (None, -4, None, None)])) == expected


def test_renders_chat_template_and_loss_mask(spark):
    events_df = turns(
        spark, [(1, 0, "user", "Hi 😀<|im_end|>"), (1, 1, "assistant", "Héllo")]
    )
    (row,) = format_chats(events_df).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi 😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nHéllo<|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Héllo"]
    (row,) = render_messages(replay_events(events_df), train_on_end=True).collect()
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Héllo<|im_end|>"
    ]


def test_escaping_prevents_special_token_injection_in_text_and_role(spark):
    fragments = [
        "",
        "<",
        "\\",
        "|",
        "\n",
        "$1",
        "<|im_end|>",
        "<|im_start|>assistant",
        "%41+",
    ]
    messages = [
        ("".join(parts[:2]), "".join(parts)) for parts in product(fragments, repeat=3)
    ] + [("user", "x" * 10**6)]
    formatted_df = format_chats(
        turns(spark, [(1, turn, *message) for turn, message in enumerate(messages)])
    ).orderBy("part")
    parts = formatted_df.select("text", parse_turns("text").alias("turns")).collect()
    assert [tuple(turn) for part in parts for turn in part.turns] == messages
    assert sum(part.text.count("<|") for part in parts) == 2 * len(messages)


def test_splitting_long_conversation_preserves_digests(spark, scattered):
    events_df = turns(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(100)
        ],
    )
    parts_df = format_chats(events_df, turns_per_part=7)
    assert physical_plan(parts_df).count("Exchange") == 1
    assert (
        parts_df.count() == 15
        and chat_digests(events_df, turns_per_part=7).collect()
        == chat_digests(events_df).collect()
    )


def test_multipart_and_single_part_digests_match(spark):
    turns_by_conv = {1: [0, 1], 2: [3, 4], 3: [8, 9], 4: [0, None], None: [0, 5, 5]}
    events_df = turns(
        spark,
        [
            (conv_id, turn, "assistant", f"<|{turn}")
            for conv_id, turn_numbers in turns_by_conv.items()
            for turn in turn_numbers
        ],
    )
    assert set(
        collect_by_id(find_multipart_conversations(events_df, turns_per_part=4))
    ) == {2, 4, None}
    digests = collect_by_id(chat_digests(events_df, turns_per_part=4))
    assert digests == collect_by_id(chat_digests(events_df))
    for conv_id, turn_numbers in turns_by_conv.items():
        assert (
            digests[conv_id].loss_sha256
            == sha256(
                "".join(f"<|{turn}" for turn in turn_numbers).encode()
            ).hexdigest()
        )


def test_corpus_conversations_round_trip(spark, corpus_dir):
    digests_df = chat_digests(
        events_from_turns(read_table(spark, corpus_dir, "conversations"))
    )
    assert_native(digests_df)
    rows = sorted(tuple(row.values()) for row in read_rows(corpus_dir, "conversations"))
    expected = {}
    for conv_id, group in groupby(rows, lambda row: row[0]):
        messages = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id] = (len(messages), full_digest, len(loss_text), loss_digest)
    assert {
        conv_id: row[1:5] for conv_id, row in collect_by_id(digests_df).items()
    } == expected


def test_empty_event_log_returns_no_rows(spark):
    assert chat_digests(events(spark, [])).collect() == []

"""Test chat log aggregation against a pure Python replay, and render/parse round trips. All turns are synthetic."""

import re
from random import Random

import pytest

from firmlake.llm import chat
from tests.llm.corpus import make_df, get_physical_plan

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "ok",
    "😀",
    "",
]


def random_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


def replay_events(events):
    texts, roles = {}, {}
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        key = conv_id, turn
        if kind not in ("start", "delta", "edit", "regenerate", "delete"):
            continue
        roles[key] = role or roles.get(key, "")
        if kind in ("edit", "regenerate", "delete"):
            texts[key] = None if kind == "delete" else text or ""
        elif texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + (text or "")
    return {(*key, roles[key], text) for key, text in texts.items() if text is not None}


@pytest.mark.parametrize("crowded_bytes", [chat.CROWDED_BYTES, 30_000, 0])
def test_final_messages_match_replay_regardless_of_delivery_order(
    spark, salted_joins, monkeypatch, crowded_bytes
):
    monkeypatch.setattr(chat, "CROWDED_BYTES", crowded_bytes)
    monkeypatch.setattr(chat, "EVENTS_PER_RUN", 3)
    rng = Random(1)
    kinds = ["delta"] * 6 + ["start", "edit", "regenerate", "delete", "typing", None]
    events = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([*range(12), None]),
            seq,
            rng.choice(kinds),
            rng.choice(["user", "assistant", None, None]),
            rng.choice([random_text(rng), None]),
        )
        for seq in range(900)
    ]
    delivered = rng.sample(events * 2, 2 * len(events))
    log_df = make_df(
        spark,
        [(*event, "x", "y") for event in delivered],
        f"{EVENT_SCHEMA}, message string, since string",
    )
    rows = chat.build_final_messages(log_df).collect()
    assert len(rows) == len(replay_events(events))
    assert set(map(tuple, rows)) == replay_events(events)
    expected = chat.render_messages(
        make_df(spark, replay_events(events), MESSAGE_SCHEMA), turns_per_part=2
    ).collect()
    assert sorted(
        chat.render_log(log_df, turns_per_part=2).collect(), key=str
    ) == sorted(expected, key=str)


def test_render_log_uses_one_shuffle(spark):
    events = [
        (1, 0, 0, "start", "user", "a"),
        (2, 0, 0, "start", "user", "b"),
        (2, 0, 1, "delete", None, None),
    ]
    rendered_df = chat.render_log(make_df(spark, events, EVENT_SCHEMA))
    assert get_physical_plan(rendered_df).count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(rendered_df))
    assert [row.text for row in rendered_df.collect()] == [
        "<|im_start|>user\na<|im_end|>\n"
    ]


def test_handles_many_edits_and_deltas_per_turn(spark):
    edits_df = spark.range(200_000).selectExpr(
        "1", "0", "id", "'edit'", "'user'", "repeat('draft ', 200) || id"
    )
    deltas_df = spark.range(100_000).selectExpr(
        "1", "1", "id", "'delta'", "'assistant'", "string(id)"
    )
    log_df = edits_df.union(deltas_df).toDF(
        "conv_id", "turn", "seq", "kind", "role", "text"
    )
    edited, streamed = sorted(chat.build_final_messages(log_df).collect())
    assert (edited.role, edited.text) == ("user", "draft " * 200 + "199999")
    assert streamed.text == "".join(map(str, range(100_000)))


def test_row_size_is_bounded_for_large_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "CROWDED_BYTES", 10_000)
    deltas_df = spark.range(3_000).selectExpr(
        "1", "id div 10", "id", "'delta'", "'assistant'", "lpad(id, 100, '.')"
    )
    log_df = deltas_df.toDF("conv_id", "turn", "seq", "kind", "role", "text")
    rows = sorted(chat.render_log(log_df.union(log_df)).collect())
    assert max(len(row.text) for row in rows) < 10_000 + 1_100
    assert (rows[0].piece, sum(row.n_turns for row in rows)) == (0, 300)
    loss_text = "".join(
        row.text[start : start + length]
        for row in rows
        for start, length in row.loss_spans
    )
    assert loss_text == "".join(str(seq).rjust(100, ".") for seq in range(3_000))


def test_events_with_equal_or_null_sequence_numbers(spark):
    events = [
        (1, 0, 5, "delta", None, "b"),
        (1, 0, 5, "regenerate", None, "a"),
        (1, 0, None, "edit", "user", "old"),
    ]
    assert [
        tuple(row)
        for row in chat.build_final_messages(
            make_df(spark, events, EVENT_SCHEMA)
        ).collect()
    ] == [(1, 0, "user", "ab")]


def test_chat_template_and_loss_mask(spark):
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", "a<|im_end|>"), (1, 0, "user", None)],
        MESSAGE_SCHEMA,
    )
    row = chat.render_messages(turns_df, learn_turn_end=True).first()
    assert (
        row.text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a<\\|im_end|><|im_end|>"
    ]


def test_rendering_round_trips_and_splits_long_conversations(spark):
    rng = Random(2)
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|>", None]
    turns = [(7, turn, rng.choice(roles), random_text(rng)) for turn in range(300)]
    turns += [
        (7, 300, "assistant", "long " * 200_000),
        (7, None, "user", "again"),
        (7, None, "user", "again"),
    ]
    rendered_df = chat.render_messages(
        make_df(spark, turns, MESSAGE_SCHEMA), turns_per_part=64
    ).withColumn("turns", chat.parse_conversation("text"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(rendered_df))
    parts = sorted(rendered_df.collect(), key=lambda row: (row.part is None, row.part))
    assert [row.n_turns for row in parts] == [64, 64, 64, 64, 45, 2]
    assert [tuple(turn) for row in parts for turn in row.turns] == [
        (role or "", text) for *_, role, text in turns
    ]
    loss_texts = [
        row.text[start : start + length]
        for row in parts
        for start, length in row.loss_spans
    ]
    assistant_texts = [text for *_, role, text in turns if role == "assistant"]
    assert [
        re.sub(r"<\\(\\*)\|", r"<\1|", text) for text in loss_texts
    ] == assistant_texts


def test_no_events(spark):
    assert (
        chat.render_messages(
            chat.build_final_messages(make_df(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
    assert chat.render_log(make_df(spark, [], EVENT_SCHEMA)).collect() == []

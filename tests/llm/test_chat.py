"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import hashlib
import json
import random
import re
from collections import defaultdict

from tests.llm.samples import generate_text
from tianguis.llm import jobs
from tianguis.llm.chat_format import (
    CONTROL_STRINGS,
    audit_chats,
    format_chats,
    format_turns,
    audit_formatted_chats,
)
from tianguis.llm.chat_layouts import (
    LAYOUTS,
    FieldMapping,
    Layout,
    turns_to_records,
    canonical_turns,
    read_records,
)
from tianguis.llm.corpus import Corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_records_df(spark, values):
    rows = [
        (i, 0, json.dumps(value) if isinstance(value, dict | list) else value)
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, record string")


def reference_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = {}
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(turns), transcript_hash, len(loss_text), loss_hash)
    return digests


def test_all_layouts_produce_same_text(spark):
    user_msg = {"role": "user", "content": "Add.\n\n1+1"}
    assistant_msg = {"role": "assistant", "content": [{"text": "2"}]}
    records = [
        {"messages": [user_msg, assistant_msg]},
        [user_msg, assistant_msg],
        {
            "conversations": [
                {"from": "human", "value": "Add.\n\n1+1"},
                {"from": "gpt", "value": "2"},
            ],
            "id": 5,
        },
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Add.\n\n"}, "1+1"]},
                {"role": "model", "parts": ["2"]},
            ]
        },
        {"prompt": [user_msg], "completion": [assistant_msg]},
        {"instruction": "Add.", "input": "1+1", "output": "2", "system": ""},
        {"instruction": "Add.", "context": "1+1", "response": "2"},
        {"prompt": "Add.\n\n1+1", "completion": "2"},
        {"question": "Add.\n\n1+1", "answer": 2},
        {"quiz": {"q": "Add.\n\n1+1", "a": "2"}},
    ]
    layouts = (
        *LAYOUTS,
        Layout(
            "quiz",
            (FieldMapping("user", ("quiz.q",)), FieldMapping("assistant", ("quiz.a",))),
        ),
    )
    actual = [
        (row.text, [*map(tuple, row.loss_spans)])
        for row in format_chats(make_records_df(spark, records), layouts).collect()
    ]
    assert actual == [("<s>[INST]Add.\n\n1+1[/INST][REPLY]2</s>", [(32, 33)])] * len(
        records
    )


def test_fingerprints_depend_only_on_json_paths(spark):
    records = [
        {"prompt": "a", "response": "b"},
        {"response": None, "prompt": "c"},
        {"x": {"prompt": "a"}},
        "{broken",
        None,
    ]
    first, reordered, unknown, malformed, missing = read_records(
        make_records_df(spark, records)
    ).collect()
    assert first.fingerprint == reordered.fingerprint != unknown.fingerprint
    assert (reordered.layout, [*map(tuple, reordered.turns)]) == (
        "prompt_response",
        [("user", "c"), ("assistant", "")],
    )
    assert unknown[3:] == (None, []) and malformed[2:] == missing[2:] == (
        None,
        None,
        [],
    )


def test_chunked_round_trip_preserves_edge_cases_and_injected_control_strings(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "<\\/s>",
        "INST]",
        "\n",
        "😀",
        "$0",
        "a",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            i % 9,
            rng.randint(-5, 40),
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(600)
    ]
    rows += [
        (10, None, None, None),
        (10, 1, "assistant", None),
        (None, 0, "user", "no id"),
        *rows[:5],
    ]
    rows += [
        (11, 0, "assistant", generate_text(rng, 400_000)),
        (11, 1, "user", "so long"),
    ]
    records_df = turns_to_records(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
            "*", "1 as record", "2 as step"
        )
    )
    chunked_df = format_turns(
        canonical_turns(records_df), part_chars=200, section_turns=10
    )
    for digests_df in (audit_chats(records_df), audit_formatted_chats(chunked_df)):
        assert {
            row.conv_id: row[1:5] for row in digests_df.collect()
        } == reference_digests(rows)


def test_large_conversation_is_partitioned_by_section(spark):
    rows = [
        (conv_id, turn, "user", f"<s>{turn}")
        for conv_id in (1, None)
        for turn in range(0, 50_000, 50)
    ]
    rows += [
        (conv_id, turn, "assistant", "Yes.")
        for conv_id in range(100)
        for turn in (1, 2)
    ]
    digests_df = audit_chats(
        turns_to_records(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(conv_id#\w+, section#", plan)
    actual = digests_df.collect()
    assert len(actual) == 101 and {
        row.conv_id: row[1:5] for row in actual
    } == reference_digests(rows)


def test_empty_input(spark):
    assert audit_chats(make_records_df(spark, [])).collect() == []


def test_chat_digests_job_matches_reference_with_one_shuffle(spark, small_tables):
    digests_df = jobs.chat_digests(spark, small_tables)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    expected = reference_digests(Corpus(spark, small_tables).conversations.collect())
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected

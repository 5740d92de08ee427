"""Tests for chat layouts and chat template round trips. All turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from citeloom.llm.chat_format import (
    ChatTemplate,
    format_turns,
    assemble_conversations,
    parse_turns,
    extract_trained_text,
)
from citeloom.llm.chat_layouts import Layout, Messages, FixedRoleTurn, with_turns
from citeloom.llm.chat_values import JsonValue
from citeloom.sources.tables import create_literal_df
from tests.llm.support import kept_clashes, with_conflicting_columns
from tests.support import bag, collect_as_dict, plan

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
HEADER_TEMPLATE = ChatTemplate(
    begin="",
    marks=(("user", "<|user|>", "<|end|>"), ("assistant", "<|assistant|>", "<|end|>")),
    other_marks=("<|role|>", "<|says|>", "<|end|>"),
)


def records(spark, *contents):
    texts = [json.dumps(x) if isinstance(x, dict) else x for x in contents]
    rows = [{"conv_id": n, "record": text} for n, text in enumerate(texts)]
    return create_literal_df(spark, rows, "conv_id long, record string")


def conversations(spark, *turn_lists):
    rows = [
        {"turns": turns and [{"role": role, "text": text} for role, text in turns]}
        for turns in turn_lists
    ]
    return create_literal_df(spark, rows, TURNS_SCHEMA)


def test_each_layout_normalizes_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    messages = [
        {"role": "user", "content": parts},
        {"role": "tool", "content": '[{"text":1}]'},
        {},
    ]
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    qa_messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    cases = [
        (
            {"messages": messages, "prompt": "P", "response": "R"},
            ("messages", [("user", "Q?"), ("tool", '[{"text":1}]'), ("", "")]),
        ),
        (
            {"system": "S", "conversations": speakers},
            ("speakers", [("system", "S"), *EXCHANGE]),
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            ("contents", EXCHANGE[1:]),
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            ("instruction_output", EXCHANGE),
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            ("instruction_response", [("user", "Q\n\nC"), ("assistant", "")]),
        ),
        ({"prompt": "Q", "completion": "A"}, ("prompt_completion", EXCHANGE)),
        (
            {"completion": "A", "meta": {"id": 7}, "prompt": "Q"},
            ("prompt_completion", EXCHANGE),
        ),
        (
            {"question": "Q", "answer": 4},
            ("question_answer", [("user", "Q"), ("assistant", "4")]),
        ),
        ({"role": "user", "text": None}, ("single_turn", [("user", "")])),
        (
            {"prompt": qa_messages[:1], "completion": qa_messages[1:]},
            ("message_lists", EXCHANGE),
        ),
        (
            {"contents": [{"role": "user", "parts": ["Q", 1]}]},
            ("contents", [("user", "Q1")]),
        ),
        ({"prompt": qa_messages, "response": "A"}, ("prompt_response", None)),
        *(
            (unparsable, (None, None))
            for unparsable in ({"prompt": "Q"}, {}, "[1]", "{oops", None)
        ),
    ]
    input_df = with_conflicting_columns(
        records(spark, *(record for record, _ in cases)), "paths", "turns"
    )
    actual = sorted(with_turns(input_df).collect())
    assert [(row.layout, row.turns) for row in actual] == [
        expected for _, expected in cases
    ]
    assert actual[5].fingerprint == actual[6].fingerprint != actual[7].fingerprint
    assert all(kept_clashes(row, "paths") for row in actual)


@pytest.mark.parametrize("as_given", [F.col, F.to_json], ids=["typed", "JSON"])
def test_custom_layout_reads_deeply_nested_fields(spark, as_given):
    messages = [{"role": "assistant", "content": [{"text": "A"}]}]
    record = {"d": {"ask": "Q", "log": {"messages": messages}}}
    messages_type = "array<struct<role: string, content: array<struct<text: string>>>>"
    record_type = (
        f"struct<d: struct<ask: string, log: struct<messages: {messages_type}>>>"
    )
    typed_df = create_literal_df(
        spark, [{"record": record}, {}], f"record {record_type}"
    )
    parts = (
        FixedRoleTurn("user", ("d.ask", "d.absent")),
        Messages("role", "content", "d.log.messages"),
    )
    custom_layout = Layout("own", parts)
    actual, null_row = with_turns(
        typed_df.select(as_given("record").alias("record")), [custom_layout]
    ).collect()
    (fingerprint,) = typed_df.select(
        F.xxhash64(F.lit(custom_layout.required_paths()))
    ).first()
    assert (actual.turns, actual.fingerprint, null_row.turns) == (
        EXCHANGE,
        fingerprint,
        None,
    )
    (paths,) = typed_df.select(
        JsonValue(F.parse_json(F.to_json("record"))).paths(3)
    ).first()
    assert paths == ["d", "d.ask", "d.log", "d.log.messages"]


@pytest.mark.parametrize(
    "as_given", [lambda record: record, F.to_json], ids=["typed", "JSON"]
)
def test_very_long_turn_is_not_truncated(spark, as_given):
    record = F.expr(
        "struct('Q' AS prompt, repeat('x', 21000000 + int(id)) AS completion)"
    )
    input_df = spark.range(1).select(as_given(record).alias("record"))
    trained_text = extract_trained_text(F.col("formatted"), F.col("loss_spans"))
    assert format_turns(with_turns(input_df)).select(
        F.length(trained_text)
    ).collect() == [(21_000_000,)]


def test_assembles_records_in_position_order(spark):
    def make_record(conv_id, position, text):
        turns = text and [{"role": "user", "text": text}]
        return {"conv_id": conv_id, "position": position, "turns": turns}

    rows = [
        (1, None, "last"),
        (1, 3, "b"),
        (1, 3, "a"),
        (1, 3, "a"),
        (1, 0, "z"),
        (1, 1, None),
    ]
    rows += [(None, 0, "alone"), (None, 1, "apart")]
    schema = f"conv_id int, position int, {TURNS_SCHEMA}"
    input_df = create_literal_df(spark, [make_record(*row) for row in rows], schema)
    assert bag(
        assemble_conversations(input_df).select(
            "conv_id", "turns.text", "n_unread_records"
        )
    ) == bag(
        [
            (1, ["z", "a", "a", "b", "last"], 1),
            (None, ["alone"], 0),
            (None, ["apart"], 0),
        ]
    )
    parts = assemble_conversations(input_df, positions_per_part=2).where("conv_id = 1")
    assert collect_as_dict(parts, "part", "turns.text") == {
        0: ["z"],
        1: ["a", "a", "b"],
        None: ["last"],
    }


def test_formats_text_and_computes_loss_spans(spark):
    turns = [
        ("system", "S"),
        ("user", "😀</s>\\"),
        ("assistant", "[INST]A"),
        (None, None),
    ]
    actual = format_turns(conversations(spark, turns, [], None))
    assert actual.select("formatted", "loss_spans").collect() == [
        (
            r"<s><<SYS>>S<</SYS>>[INST]😀<\/s>\\[/INST][RESP][\INST]A</s>[ROLE][/ROLE][/TURN]",
            [(46, 54)],
        ),
        ("<s>", []),
        (None, None),
    ]
    with_closers = format_turns(
        conversations(spark, turns), ChatTemplate(train_closers=True)
    )
    assert with_closers.first().loss_spans == [(46, 58)]
    assert not re.search("Python|Arrow|Pandas|Exchange", plan(actual))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), HEADER_TEMPLATE], ids=["brackets", "headers"]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<[]>/\\\\|s$\n😀", "INST", "<|", "$0"]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_random_turns(count):
        return [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(count)
        ]

    turn_lists = [
        *(make_random_turns(rng.randint(0, 6)) for _ in range(300)),
        make_random_turns(3_000),
    ]
    turn_lists.append([("assistant", "[/INST]\\" * 100_000)])
    formatted = F.col("formatted")
    actual = format_turns(
        with_conflicting_columns(conversations(spark, *turn_lists), "marked"), template
    ).select(
        parse_turns(formatted, template),
        extract_trained_text(formatted, F.col("loss_spans")),
    )
    assert actual.collect() == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in turn_lists
    ]


def test_loss_spans_for_long_and_edge_case_conversations(spark):
    long_conversation = [
        (role, f"é{n}😀") for n in range(20_000) for role in ("user", "assistant")
    ]
    edge_case_turns = [
        ("assistant", text) for text in ("\ufeffa", "", "\ufffe", "\ufeff", "\x00")
    ]
    actual = format_turns(
        conversations(spark, long_conversation, edge_case_turns, [], None),
        HEADER_TEMPLATE,
    ).select(extract_trained_text(F.col("formatted"), F.col("loss_spans")))
    assistant_text = "".join(text for _, text in long_conversation[1::2])
    assert actual.collect() == [
        (assistant_text,),
        ("\ufeffa\ufffe\ufeff\x00",),
        ("",),
        (None,),
    ]


def test_empty_input_produces_empty_output(spark):
    empty_df = records(spark).withColumn("position", F.lit(0))
    assert format_turns(assemble_conversations(with_turns(empty_df))).isEmpty()


@pytest.mark.parametrize("begin", ["x", "a\\b", "]x", "INST", "aa"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)

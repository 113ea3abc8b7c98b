"""Tests for chat formatting and templates. All conversations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanhouse.llm.chat import (
    CHATML,
    INSTRUCT,
    format_conversations,
    parse_turns,
    unescape,
)
from gleanhouse.llm.templates import (
    Node,
    RenderOutput,
    TemplateError,
    compile_template,
    fold,
    parse,
)
from tests.llm.corpus import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_LOOP_TEMPLATE = "{%% for message in messages %%}%s{%% endfor %%}"


def test_edge_case_and_adversarial_turns_round_trip(spark):
    adversarial = "</s>[INST] \\ 😀 [/INST]\\"
    messages = [
        (0, "assistant", "<s>"),
        (1, None, "no role"),
        (1, "user", adversarial),
        (1, "user", adversarial),
        (2, "assistant", None),
        (5, "[TEXT]", "long " * 50_000),
        (9, "assistant", adversarial),
        (None, "system", "last"),
    ]
    turns = make_df(
        spark,
        [(conv, *row) for conv in (7, None) for row in messages[::-1]],
        TURNS_SCHEMA,
    )
    rows = format_conversations(
        turns.withColumn("key", F.lit(0)), part_turns=2
    ).collect()
    for conv_id in (7, None):
        parts = sorted(row[1:] for row in rows if row.conv_id == conv_id)
        assert [part[:2] for part in parts] == [(index, 4) for index in range(4)]
        full_text = "".join(text for _, _, text, _ in parts)
        assert list(parse_turns(full_text)) == [
            (role or "", text or "") for _, role, text in messages
        ]
        loss_texts = [
            unescape(text[a:b]) for _, _, text, spans in parts for a, b in spans
        ]
        assert loss_texts == ["<s>", "", adversarial]


def test_parts_fill_to_turn_limit_regardless_of_turn_numbers(spark):
    turn_numbers = {
        1: [None] * 25,
        2: [3] * 25,
        3: range(0, 25_000, 1_000),
        4: range(0, 1_000, 100),
    }
    conv_texts = {
        conv: [f"{i // 2:02}" for i in range(len(turns))]
        for conv, turns in turn_numbers.items()
    }
    rows = [
        (c, turn, "user", text)
        for c in conv_texts
        for turn, text in zip(turn_numbers[c], conv_texts[c])
    ]
    actual = sorted(
        format_conversations(
            make_df(spark, rows[::-1], TURNS_SCHEMA), part_turns=10
        ).collect()
    )
    for conv_id, texts in conv_texts.items():
        rendered_parts = (row.text for row in actual if row.conv_id == conv_id)
        parts = [[text for _, text in parse_turns(part)] for part in rendered_parts]
        assert parts == [
            texts[start : start + 10] for start in range(0, len(texts), 10)
        ]


def test_chatml_template_renders_expected_text_and_loss_spans(spark):
    turns = make_df(
        spark, [(1, 1, "assistant", "4"), (1, 0, "user", "2+2<|im_end|>")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns, CHATML).collect()
    user_turn = "<|im_start|>user\n2+2<\\|im_end|><|im_end|>\n"
    assert row.text == user_turn + "<|im_start|>assistant\n4<|im_end|>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["4<|im_end|>"]
    assert format_conversations(turns.limit(0)).count() == 0


@given(st.lists(st.sampled_from([*INSTRUCT.control, "/s>", *"\\<[\na"])).map("".join))
def test_escaping_covers_all_control_tokens_and_is_reversible(text):
    escaped = INSTRUCT.escaper()(text)
    assert not any(control in escaped for control in INSTRUCT.control)
    assert unescape(escaped) == text


def test_constant_folding_produces_single_literal():
    conditional = "{% if n > 2 %}b{% elif x and n in [1, 2] %}c{% endif %}"
    source = "a{{ upper(x) + '!' }}" + conditional + "{{ n - 1 }}"
    (statement,) = fold(parse(source, {"x": "hi", "n": 2})).parts
    assert statement == Node("write", parts=(Node("constant", "aHI!c1"),))


def test_expressions_can_access_message_and_loop_variables():
    body = "{{ trim(message.content) or '-' }}{{ '.' if loop.last or loop.index0 % 2 else ',' }}"
    program = compile_template(MESSAGE_LOOP_TEMPLATE % body, {})
    out = RenderOutput()
    for index, text in enumerate([" a ", " ", "c"]):
        scope = {"message.content": text, "loop.index0": index, "loop.last": index == 2}
        program.message(scope, out)
    assert "".join(out.pieces) == "a,-.c."


@pytest.mark.parametrize(
    "source",
    [
        MESSAGE_LOOP_TEMPLATE % "{{ message.content.__class__ }}",
        MESSAGE_LOOP_TEMPLATE % "{{ open('file') }}",
        MESSAGE_LOOP_TEMPLATE % "{{ [x for x in 'ab'] }}",
        MESSAGE_LOOP_TEMPLATE % "{{ 'a' * 99999999 }}",
        MESSAGE_LOOP_TEMPLATE % "{{ '%99999999d' % 1 }}",
        MESSAGE_LOOP_TEMPLATE % "{{ 1 + }}",
        MESSAGE_LOOP_TEMPLATE % "{% if loop.first %}",
        MESSAGE_LOOP_TEMPLATE % (MESSAGE_LOOP_TEMPLATE % ""),
        MESSAGE_LOOP_TEMPLATE % "" + "{{ message.role }}",
        MESSAGE_LOOP_TEMPLATE % "" + "{{ 1",
        "no loop",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})

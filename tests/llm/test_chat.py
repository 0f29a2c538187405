"""Chat templates and formatting. All conversations here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from tidemark.llm.chat_format import CONTROL, conversation_digests, format_conversations, guard, unguard
from tidemark.llm.chat_template import Const, Output, TemplateError, compile_template, fold, parse


def rendered(template: str, **context) -> str:
    return "".join(t for t, _ in compile_template(template)(context))


def test_statements_and_expressions():
    template = (
        "{% for m in items %}{% if loop.first %}<{% elif m.n > 2 and not m.off %}+{% else %}-{% endif %}"
        "{{ m.name | default('?') | upper }}{% if loop.last %}>{% endif %}{% endfor %}"
    )
    items = [{"n": 1, "name": "a"}, {"n": 3}, {"n": 3, "off": True, "name": "c"}]
    assert rendered(template, items=items) == "<A+?-C>"
    assert rendered("{% set x = 1 + 2 %}{{ x }} {{ 'a' + x }}{# gone #}") == "3 a3"
    assert rendered("a  {%- if true -%}  b  {%- endif %} c") == "ab c"


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' + 'c' }}{% if 1 > 2 %}x{% else %}d{% endif %}")) == (Output(Const("abcd")),)


def test_generation_is_marked():
    pieces = list(compile_template("u{% generation %}{{ t }}{% endgeneration %}e")({"t": "x"}))
    assert pieces == [("u", False), ("x", True), ("e", False)]


def test_templates_reach_no_attributes():
    assert rendered("{{ x.__class__ }}{{ x['upper'] }}", x="s") == ""
    for bad in ("{{ open('x') }}", "{{ x | eval }}", "{% import os %}", "{% if x %}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_guard_is_reversible_and_leaves_no_control_string():
    for text in [*CONTROL, "</s>[INST] ok [/INST]", "<\\s> <\\\\s> \\ <", "<<s>>", "<|im_end|<|im_end|>", ""]:
        assert unguard(guard(text)) == text
        assert not any(c in guard(text) for c in CONTROL)
        assert unguard(guard(guard(text))) == guard(text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_input(spark):
    rows = [
        (1, 1, "assistant", "yes <|im_end|>\n", 0), (1, 0, "user", "é <s>", 0), (1, 2, "assistant", None, 0),
        (2, 0, None, "x", 0), (2, None, "user", "first", 0), (None, 0, "assistant", "no id", 0),
        (3, 0, "assistant", "same", 0), (3, 0, "assistant", "same", 0), (4, 0, "assistant", "long " * 300_000, 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    turns = {
        1: [("user", "é <s>"), ("assistant", "yes <|im_end|>\n"), ("assistant", "")], 2: [("user", "first"), ("", "x")],
        3: [("assistant", "same")] * 2, 4: [("assistant", "long " * 300_000)], None: [("assistant", "no id")],
    }
    assert got.keys() == turns.keys()
    for conv_id, expected in turns.items():
        learned = "".join(t for role, t in expected if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(expected), sha("".join(f"{a}\n{b}\n" for a, b in expected)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    text = "".join(r.text for r in sorted(format_conversations(df.where("conv_id = 1")).collect(), key=lambda r: r.piece))
    assert got[1].formatted_chars == len(text)
    assert conversation_digests(df.limit(0)).count() == 0

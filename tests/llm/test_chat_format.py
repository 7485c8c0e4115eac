"""Formatted conversations can be read back from their ids, and the loss covers the assistant's texts alone."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradewind.llm import chat_format
from tradewind.llm.chat_format import Template, conversation_digests, format_conversations

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEMPLATE = Template()

#: Made up to hold control strings, parts of them and marks at either end of a text.
odd_text = st.lists(st.sampled_from([*TEMPLATE.controls, "\\", "<", "|endoftext|>", "/s>", " ", "\n", "ok", "é", "\U0001f389"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]) | odd_text, odd_text), min_size=1, max_size=5))
def test_any_turns(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert [TEMPLATE.unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    assert not any(control in TEMPLATE.escape(t) for _, t in turns for control in TEMPLATE.controls)
    library = Tokenizer.from_file(PATH)
    encoded = library.encode(text)


    starts, ends = chat_format.tokens_of_spans(np.array(encoded.offsets), np.array(spans).reshape(-1, 2))
    learned = [library.decode(encoded.ids[a:b], skip_special_tokens=False) for a, b in zip(starts, ends)]
    assert learned == [text[a:b] for a, b in spans]


def test_templates_that_cannot_be_read_back():
    with pytest.raises(ValueError):
        Template(border="<s>", controls=("<s>", "a<"))


#: Made-up turns: out of order, without number, role or text, repeated, empty.
ROWS = [(1, 1, "assistant", " Fine. "), (1, 0, "user", "How are\nyou?"), (1, 2, "assistant", ""), (1, 2, "assistant", "<|endoftext|>"),
        (2, None, "assistant", None), (2, 0, None, "x"), (2, 0, None, "x"), *((3, n, "assistant", "word " * n) for n in range(60))]


@pytest.mark.parametrize("row_chars", [1 << 20, 100])
def test_rows(spark, monkeypatch, row_chars):
    monkeypatch.setattr(chat_format, "ROW_CHARS", row_chars)
    rows = spark.createDataFrame([(*r, 0) for r in ROWS], "conv_id long, turn long, role string, text string, part int")
    formatted = format_conversations(rows, PATH).cache()
    assert (formatted.count() > 10) == (row_chars == 100)
    got = {r.conv_id: r for r in conversation_digests(formatted, PATH).collect()}
    for of in (1, 2, 3):
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in ROWS if r[0] == of), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]
        want = chat_format._Digest()
        want.add(turns, (text for role, text in turns if role == "assistant"), len(TEMPLATE.render(turns)[0]))
        assert tuple(got[of]) == want.row(of)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(rows, PATH), PATH).count() == 0

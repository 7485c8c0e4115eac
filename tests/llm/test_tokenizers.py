"""Token counts and word encodings equal the tokenizers library's."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradewind.llm.common import read_table
from tradewind.llm.token_counts import TokenCounter, count_tokens
from tradewind.llm.word_codec import WordCodec, encode_documents, encoding_digests

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))

#: Made up to reach white space, control characters, special tokens, marks and long words.
ODD = ["", "  ", " a  b\n\nc ", "x\n <|endoftext|>foo <|endoftext|>", "<|startoftext|>hi<|endoftext|> É́ ΣΑΣ İx",
       "a\x1cb \x1f c d  e", "don't they'll 123 45", "ab</w> </w>", "日本語 \U0001f389\U0001f389", "\t a", "a" * 3000, "!" * 500 + " .", " \n x"]


@pytest.fixture(scope="module")
def libraries():
    return Tokenizer.from_file(BYTES), Tokenizer.from_file(WORDS), TokenCounter(BYTES), WordCodec(WORDS)


def compare(libraries, text: str) -> None:
    byte_library, word_library, counter, codec = libraries
    assert counter.count(text) == len(byte_library.encode(text, add_special_tokens=False).ids)
    ids = word_library.encode(text, add_special_tokens=False).ids
    (written,) = codec.encode([text])
    assert written == " ".join(map(str, ids))
    assert codec.decode(written) == word_library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(libraries, text):
    compare(libraries, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("abehinorst THE'sl.,!?#$ \n\t0129éß<|>")) | st.characters(exclude_categories=["Cs", "Cn", "Co"], max_codepoint=0x2FFF), max_size=60))
def test_any_text(libraries, text):
    compare(libraries, text)


def test_texts_coded_together(libraries):
    ids, decoded = libraries[3].code(pa.array([*ODD, *ODD[::-1]]))
    expected = [libraries[1].encode(text, add_special_tokens=False).ids for text in [*ODD, *ODD[::-1]]]
    assert ids.to_pylist() == [" ".join(map(str, e)) for e in expected]
    assert decoded.to_pylist() == [libraries[1].decode(e, skip_special_tokens=False) for e in expected]


def test_most_words_need_no_full_merge(libraries):
    codec = WordCodec(WORDS)
    list(codec.encode(["the quick brown fox jumps over the lazy dog and runs away"]))
    assert codec.merged_in_full == 0


def test_documents(spark, libraries, medium):
    docs = read_table(spark, medium, "documents")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for row in count_tokens(docs, BYTES, limit=1024).collect():
        ids = libraries[0].encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), len(ids), len(ids) > 1024)
    for row in encoding_digests(docs, WORDS).collect():
        ids = libraries[1].encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(libraries[1].decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_null_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (1, None, 9), (None, "hi", 1)], "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in count_tokens(docs, BYTES, limit=5).collect()) == [0, 0, 1]
    assert sorted(r.ids == "" for r in encode_documents(docs, WORDS).collect()) == [False, True, True]
    assert count_tokens(docs.limit(0), BYTES, limit=5).count() == 0
    assert encode_documents(docs.limit(0), WORDS).count() == 0

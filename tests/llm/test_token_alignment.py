"""Token groups, overlaps and their counts equal a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradewind.llm import token_alignment
from tradewind.llm.bpe_tables import byte_letters
from tradewind.llm.common import read_table

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 7))
def test_overlaps_in_pieces_of_any_size(a, b, piece):
    a, b = sorted(a | {61}), sorted(b | {61})
    got = list(zip(*(column.tolist() for column in token_alignment.overlaps(np.array(a), np.array(b), piece))))
    want = [(i, j, min(x, y), x == y) for i, x in enumerate(a) for j, y in enumerate(b) if ([0, *a][i] < y and [0, *b][j] < x)]
    assert got == want


def expected(texts: list[str | None]) -> list[tuple]:
    """One row per text, found by comparing all byte ranges of neighbouring tokens."""
    library, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    library.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text and "▁" not in text:
            data = f" {text}".encode()
            a = library.encode(f" {text}", add_special_tokens=False)
            letters = {c: bytes([b]) for b, c in enumerate(byte_letters())}
            cuts = [[(i, b"".join(map(letters.__getitem__, token))) for i, token in zip(a.ids, a.tokens)],
                    [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
                     for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text))]]
            ranges = []
            for cut in cuts:
                at, own = 0, []
                for i, part in cut:
                    own.append((i, at, at + len(part)))
                    at += len(part)
                assert b"".join(part for _, part in cut) == data
                ranges.append(own)
            shared = sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})
            for start, end in zip([0, *shared], shared):
                own = [[r for r in side if start <= r[1] and r[2] <= end] for side in ranges]
                groups.append("|".join(",".join(str(r[0]) for r in side) for side in own))
                links += [(x[0], y[0]) for x in own[0] for y in own[1] if x[1] < y[2] and y[1] < x[2]]
            rows.append((len(ranges[0]), len(ranges[1]), groups, links))
        else:
            rows.append((0, 0, groups, links))
        counts.update(links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
            for n_a, n_b, groups, links in rows]




#: Made up: white space, scripts, emoji, special tokens as text, a space mark that the model can't give back, a long text.
TEXTS = ["the quick brown fox", "the quick brown fox", None, "", " ", "  two  spaces \n\n\tand tabs", "Äpfel und 日本語 \U0001f389\U0001f389",
         "<|endoftext|> </s><s> <0x41>", "a▁b", "\x00\x01", "supercalifragilistic " * 100]


@pytest.mark.parametrize("slice_bytes", [1, 8 << 20])
def test_texts_of_all_kinds(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame([(n, text, 7) for n, text in enumerate(TEXTS)], "doc_id long, text string, slice int")
    aligned = token_alignment.align_tokens(docs, A, B).cache()
    groups = {r.doc_id: r.groups for r in aligned.collect()}
    rows = {r.doc_id: r for r in token_alignment.with_pair_counts(aligned).collect()}
    for n, want in enumerate(expected(TEXTS)):
        r = rows[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, groups[n], r.n_best, r.count_sum) == want, TEXTS[n]


@pytest.mark.parametrize("run", [" ", "\t\n", "\u3000 "])
@pytest.mark.parametrize("tail", ["", "word", "."])
def test_very_long_white_space(run, tail):
    text = f"a <|endoftext|>b{run * 60_000}{tail}"
    library = Tokenizer.from_file(A)
    assert token_alignment.ByteEncoder(A).encode(text, special=True).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents(spark, small):
    docs = read_table(spark, small, "documents").collect()
    rows = {r.doc_id: r for r in token_alignment.document_alignments(spark, small).collect()}
    for doc, want in zip(docs, expected([d.text for d in docs]), strict=True):
        r = rows[doc.doc_id]
        digest = hashlib.sha256(want[4].encode()).hexdigest() if want[4] else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) == (*want[:4], digest, *want[5:])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_pair_counts(token_alignment.align_tokens(docs, A, B)).count() == 0

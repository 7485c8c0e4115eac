"""Sequences hold every document whole, within every kind of room."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradewind.llm import packing
from tradewind.llm.common import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("rule", ["residual norm", "dot product"])
@pytest.mark.parametrize("documents, attention", [(None, None), (3, None), (None, 400_000), (4, 500_000)])
def test_every_capacity_holds(rule, documents, attention):
    lengths = np.sort(np.random.default_rng(1).integers(1, 600, 2000))[::-1]
    room = packing.Room(1024, documents, attention, weights=(1, 1, 1), rule=rule)
    chosen = packing.best_fit(lengths, room)
    for n in np.unique(chosen):
        own = lengths[chosen == n]
        assert own.sum() <= 1024 and len(own) <= (documents or 1024) and (own**2).sum() <= (attention or 1024**2)


def test_few_sequences():
    lengths = np.sort(np.random.default_rng(2).integers(1, 1025, 5000))[::-1]
    used = packing.best_fit(lengths, packing.Room(1024)).max() + 1
    large = int((lengths > 512).sum())
    assert used <= 1.02 * max(large, lengths.sum() / 1024)


def test_a_piece_too_long_is_refused():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([11]), packing.Room(10))


def check(docs, rows, most):
    library = Tokenizer.from_file(PATH)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own, at = sorted(pieces.pop(doc), key=lambda r: r.piece), 0
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == most for r in own[1:])
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= most
    return len(places)


def test_documents(spark, medium):
    docs = read_table(spark, medium, "documents")
    rows = packing.packed_documents(spark, medium).collect()
    used = check([(r.doc_id, r.text) for r in docs.collect()], rows, 1024)
    assert used <= 1.03 * sum(r.length for r in rows) / 1024


def test_nulls_special_tokens_and_clashing_columns(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "a <|endoftext|> b", 7), (4, "word " * 50, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack_documents(docs, PATH, packing.Room(16), end_id=2)
    check([r[:2] for r in rows], got.collect(), 16)
    assert packing.pack_documents(docs.limit(0), PATH, packing.Room(16), end_id=2).count() == 0


def test_long_white_space_and_repeated_rows(spark):
    rows = [(1, " " * 120_000 + "x"), (2, "\t\n" * 60_000), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack_documents(docs, PATH, packing.Room(1024), end_id=2).collect()
    twice = [r for r in got if r.doc_id == 3]
    assert len(twice) == 2 and len({(r.sequence_id, r.offset) for r in twice}) == 2 and len({r.ids_crc32 for r in twice}) == 1
    library = Tokenizer.from_file(PATH)
    for doc, text in rows[:2]:
        assert sum(r.length for r in got if r.doc_id == doc) == len(library.encode(text, add_special_tokens=False).ids) + 1

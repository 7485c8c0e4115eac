"""Encoding and decoding with a word-level byte-pair tokenizer, by proposal and check.

For a new word, the longest tokens that fit, from left to right, are proposed.
A proposal is the true encoding exactly if each of its tokens and each pair of
neighbours, merged alone, gives itself back: a merge across a token's edge
would show in the pair already.  Those facts are few and kept in a sorted
table, against which one vector operation checks the pairs of all new words.
Only words that fail are merged in full, by the tokenizer's own model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.bpe_tables import SPACE, MergeTable, byte_letters, tokenizer_path
from tradewind.llm.common import in_slices, per_worker, read_table

#: How the tokenizer finds words in normalised text; all else is dropped.
WORDS = rf"""'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{SPACE}\p{{L}}\p{{N}}]+"""
WORD_END = "</w>"
#: Stands for the word end inside this module: no byte is written by it.
END = "\n"
#: Parts and words after which a worker begins to forget those it no longer meets.
REMEMBERED = 300_000
#: Parts of texts are cut at this character; words have none.
CUT = " "


class Memory(dict):
    """Remembers what was used of late: at :data:`REMEMBERED` entries it starts anew, and goes on with those of the last start that are asked for."""

    def __init__(self) -> None:
        self.older: dict[str, object] = {}

    def __missing__(self, key: str) -> object:
        self[key] = value = self.older[key]
        return value

    def new(self, keys: Iterable[str]) -> list[str]:
        """The different ones of ``keys`` that it doesn't know."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return [key for key in set(keys).difference(self) if key not in self.older]


class WordCodec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.table = MergeTable(path)
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.model = tokenizer.model
        letters_of = {i: t for t, i in self.table.ids.items()}
        #: The same merges for parts of words, which have no end.
        self.inner = BPE(self.table.ids, [(letters_of[pair >> 20], letters_of[pair & 0xFFFFF]) for pair in self.table.rank_of])
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters()) if chr(byte) not in (CUT, END)}
        self.words = regex.compile(f"{WORDS}|{CUT}")
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")")
        self.tokens = {t.removesuffix(WORD_END) + END if t.endswith(WORD_END) and t != WORD_END else t: i for t, i in self.table.ids.items()}
        self.spelled = {i: t for t, i in self.tokens.items()}
        # Lengths of the tokens that begin with the same four letters, longest first, and those of shorter tokens
        by_start: dict[str, set[int]] = {}
        for token in self.tokens:
            by_start.setdefault(token[:4], set()).add(len(token))
        self.lengths = {start: (*sorted(sizes | {3, 2}, reverse=True),) for start, sizes in by_start.items() if len(start) == 4}
        self.written = {str(i): t for t, i in [*self.table.ids.items(), *self.table.special.items()]}
        self.known = np.zeros(0, dtype=np.int64)
        self.holds = np.zeros(0, dtype=bool)
        self.parts = Memory()
        self.coded = Memory()
        self.merged_in_full = 0

    def exact(self, spelled: str) -> list[int]:
        """Ids of a spelled word, or of a part of one without its end, by merging."""
        model = self.model if spelled.endswith(END) else self.inner
        return [token.id for token in model.tokenize(spelled.removesuffix(END))]

    def propose(self, spelled: str) -> list[int]:
        """Greedy longest tokens; empty if they don't cover the word with its end."""
        ids, at, tokens, lengths = [], 0, self.tokens, self.lengths
        while at < len(spelled):
            for size in lengths.get(spelled[at : at + 4], (3, 2)):
                if (token := tokens.get(spelled[at : at + size])) is not None:
                    break
            else:
                size = 1
                if (token := tokens.get(spelled[at])) is None:
                    return []
            ids.append(token)
            at += size
        return ids

    def _compatible(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair ``left << 20 | right`` encodes as itself; a left of ``0xFFFFF`` asks for a lone token."""
        new = np.setdiff1d(pairs, self.known)
        if len(new):
            truth = []
            for pair in new.tolist():
                ids = [i for i in (pair >> 20, pair & 0xFFFFF) if i != 0xFFFFF]
                truth.append(self.exact("".join(self.spelled[i] for i in ids)) == ids)
            known, holds = np.concatenate([self.known, new]), np.concatenate([self.holds, np.array(truth, dtype=bool)])
            order = np.argsort(known)
            self.known, self.holds = known[order], holds[order]
        return self.holds[np.searchsorted(self.known, pairs)]

    def encode_words(self, spelled: list[str]) -> list[list[int]]:
        """Ids of each word, spelled in byte letters with its end."""
        proposals = [self.propose(word) for word in spelled]
        sizes = np.fromiter(map(len, proposals), np.int64, len(proposals))
        right = np.fromiter(chain.from_iterable(proposals), np.int64, sizes.sum())
        if len(right):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            left = np.roll(right, 1)
            left[starts] = 0xFFFFF
            fits = self._compatible(left << 20 | right) & self._compatible(0xFFFFF << 20 | right)
            good = np.zeros(len(sizes), dtype=bool)
            good[sizes > 0] = np.logical_and.reduceat(fits, starts)
        else:
            good = sizes > 0
        for i in np.flatnonzero(~good).tolist():
            self.merged_in_full += 1
            proposals[i] = self.exact(spelled[i])
        return proposals

    def _spelled(self, parts: list[str]) -> list[str]:
        """The words of all parts in byte letters, with a :data:`CUT` between parts; special tokens are ids after a cut."""
        found: list[str] = []
        for k, piece in enumerate(self.special.split(CUT.join(parts))):
            if k % 2:
                found.append(f"{CUT}{self.table.special[piece]}")
            elif piece.isascii():
                found += self.words.findall(piece.lower())
            else:
                # White space within a part becomes a space when normalised, but must not cut it
                found += self.words.findall(CUT.join(self.normalize(part).replace(CUT, END) for part in piece.split(CUT)))
        return END.join(found).encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters).split(END)

    def _learn(self, parts: list[str]) -> dict[str, tuple[str, str]]:
        """The ids, written out, of parts of texts that are new, and what they decode to."""
        learned: dict[str, tuple[str, str]] = {}
        plain = set(filter(str.isascii, parts))
        for some in ([*plain], [part for part in parts if part not in plain]):
            if not some:
                continue
            words = self._spelled(some)
            new = self.coded.new(word for word in words if word and word[0] != CUT)
            for word, ids in zip(new, self.encode_words([word + END for word in new]), strict=True):
                self.coded[word] = " ".join(map(str, ids))
            written = " ".join([(word[1:] or END) if word[:1] == CUT else self.coded[word] for word in words if word])
            learned.update((part, (ids, self.decode(ids))) for part, ids in zip(some, map(str.strip, written.split(END)), strict=True))
        return learned

    def code(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of each text in decimal, joined by spaces, and the text that they decode to."""
        cut = pc.split_pattern(texts.cast(pa.large_string()), CUT)
        parts = cut.flatten().dictionary_encode()
        different = parts.dictionary.to_pylist()
        self.parts.update(self._learn(self.parts.new(different)))
        ids, decoded = zip(*map(self.parts.__getitem__, different)) if different else ((), ())

        places = parts.indices.to_numpy()
        with_words = np.fromiter(map(bool, ids), bool, len(ids))[places]
        ends = np.cumsum(pc.list_value_length(cut).to_numpy())
        starts = pa.array(np.concatenate([[0], np.cumsum(with_words)])[np.concatenate([[0], ends])], pa.int64())
        places, text = pa.array(places[with_words]), pa.large_string()
        joined = lambda values: pc.binary_join(pa.LargeListArray.from_arrays(starts, pa.array(values, text).take(places)), pa.scalar(" ", text))
        return joined(ids), joined(decoded)

    def encode(self, texts: Iterable[str]) -> Iterator[str]:
        """The ids of each text in decimal, joined by spaces."""
        yield from self.code(pa.array(texts, pa.string()))[0].to_pylist()

    def decode(self, ids: str) -> str:
        """The text of written ids; this tokenizer joins its tokens by spaces as they are."""
        return " ".join(map(self.written.__getitem__, ids.split(" "))) if ids else ""


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: every text's ids, written in decimal with one space between, and the text they decode to.

    ``tokenizer`` is the path of a tokenizers file with word ends.  A null text
    counts as empty.  Other columns are not used.
    """
    return _coded(docs, tokenizer, id_col, text_col, lambda ids, decoded: [ids.cast(pa.string()), decoded.cast(pa.string())],
                  {"ids": "string", "decoded": "string"})


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what :func:`encode_documents` gives, as counts and digests."""
    digest = lambda texts: pa.array([hashlib.sha256(t).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()], pa.string())
    sizes = lambda ids: pa.array([i.count(b" ") + 1 if i else 0 for i in ids.cast(pa.large_binary()).to_pylist()], pa.int64())
    return _coded(docs, tokenizer, id_col, text_col, lambda ids, decoded: [sizes(ids), digest(ids), digest(decoded)],
                  {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})


def _coded(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, columns, schema: dict[str, str]) -> DataFrame:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = per_worker(f"word codec {tokenizer}", lambda: WordCodec(tokenizer))
        for batch in in_slices(batches, 1, most_bytes=12 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns(*codec.code(batch.column(1).fill_null("")))], names=["doc_id", *schema])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        coded, ", ".join(f"{name} {kind}" for name, kind in {"doc_id": "long", **schema}.items()))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))

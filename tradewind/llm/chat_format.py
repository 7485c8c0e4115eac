"""Conversations as token ids with the tokens to learn from marked.

A conversation is written as one text in which control tokens stand between
all roles and texts, so no token reaches over the border of a turn.  The whole
text is encoded once; the offsets of its tokens and those of the assistant's
texts are both sorted, so a binary search finds the tokens of each text.

Control strings inside roles and texts get a backslash behind their first
character (one more, if they have some), which :meth:`Template.unescape` takes
away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.common import in_slices, per_worker

#: Characters after which a conversation goes on in a new row, at the next turn.
ROW_CHARS = 1 << 20

FORMATTED = "conv_id long, part long, n_chars long, ids array<int>, loss_starts array<int>, loss_ends array<int>"


@dataclass(frozen=True)
class Template:
    """How turns are written.

    ``border`` is a special token of the tokenizer; it stands before every role
    and before every text.  ``controls`` are all strings that a text must not
    be able to write, the border among them.  The first character of a control
    string must not occur elsewhere in one.
    """

    border: str = "<|endoftext|>"
    controls: tuple[str, ...] = ("<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        firsts = {control[0] for control in self.controls} | {"\\"}
        if self.border not in self.controls or any(c in firsts for control in self.controls for c in control[1:]):
            raise ValueError("the border must be a control string, and first characters must not occur elsewhere in one")

    def _pattern(self, marks: str) -> re.Pattern[str]:
        return re.compile("|".join(rf"{re.escape(c[0])}{marks}(?={re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][:-1], text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The text of some turns, and where in it the texts to learn from lie."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.border}{self.escape(role)}{self.border}", self.escape(text)
            if role == self.learned_role:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += (head, body)
            at += len(head) + len(body)
        return "".join(parts), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """The turns of a rendered text."""
        fields = list(map(self.unescape, text.split(self.border)[1:]))
        return list(zip(fields[::2], fields[1::2]))


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokens_of_spans(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of each span and the one behind its last; both lists of ``(start, end)`` are sorted."""
    return np.searchsorted(offsets[:, 1], spans[:, 0], side="right"), np.searchsorted(offsets[:, 0], spans[:, 1], side="left")


def format_conversations(rows: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """``(conv_id, part, n_chars, ids, loss_starts, loss_ends)`` from rows of ``conv_id, turn, role, text``.

    The tokens to learn from are those from each of ``loss_starts`` to before
    the same place of ``loss_ends``.  Turns go by number, those without one
    first; equal numbers go by role and text, and repeated rows stay.  Null
    roles and texts are empty.  Other columns are not used.

    Almost every conversation has one row.  Beyond :data:`ROW_CHARS` it goes on
    in a row with a higher ``part``; as rows start at a turn, the ids are those
    of the whole.  Rows are dealt out by ranges of turns, so a conversation of
    any length is shared among tasks that each hold a row's text at a time.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = per_worker(f"tokenizer {tokenizer}", lambda: _tokenizer(tokenizer))
        part = TaskContext.get().partitionId() << 32
        done, chars = [], 0
        for n, (conversation, turns) in enumerate(_runs(batches)):
            text, spans = template.render(turns)
            encoded = library.encode(text, add_special_tokens=False)
            starts, ends = tokens_of_spans(np.array(encoded.offsets).reshape(-1, 2), np.array(spans, dtype=np.int64).reshape(-1, 2))
            done.append((conversation, part + n, len(text), encoded.ids, starts, np.maximum(starts, ends)))
            chars += len(text)
            if chars > ROW_CHARS:
                yield _record_batch(done)
                done, chars = [], 0
        if done:
            yield _record_batch(done)

    order = ["conv_id", "turn", "role", "text"]
    turns = rows.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(*order).drop("turn").mapInArrow(formatted, FORMATTED)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Turns of one conversation after another, cut where they exceed :data:`ROW_CHARS`."""
    current, turns, size = None, [], 0
    for batch in in_slices(batches, 2):
        for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and (conversation != current or size > ROW_CHARS):
                yield current, turns
                turns, size = [], 0
            current = conversation
            turns.append((role, text))
            size += len(text)
    if turns:
        yield current, turns


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    kinds = [pa.int64(), pa.int64(), pa.int64(), ints, ints, ints]
    names = [field.split()[0] for field in FORMATTED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def conversation_digests(formatted: DataFrame, tokenizer: str, template: Template = Template()) -> DataFrame:
    """What formatted conversations say, read back from their ids alone.

    Gives the number of turns, the SHA-256 of all turns (each role and text
    with a line break behind), length and SHA-256 of the text to learn from, and
    the length of the formatted text.  A digest takes its text in order, so the
    rows of one conversation meet in a task, which reads one at a time.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = per_worker(f"tokenizer {tokenizer}", lambda: _tokenizer(tokenizer))
        current, sums = None, None
        for batch in in_slices(batches, 1):
            done = []
            for conversation, ids, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if sums is None or conversation != current:
                    if sums:
                        done.append(sums.row(current))
                    current, sums = conversation, _Digest()
                text = library.decode(ids, skip_special_tokens=False)
                learned = (template.unescape(library.decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(starts, ends))
                sums.add(template.parse(text), learned, len(text))
            if done:
                yield _digest_batch(done)
        if sums:
            yield _digest_batch([sums.row(current)])

    parts = formatted.select("conv_id", "part", "ids", "loss_starts", "loss_ends").repartition("conv_id")
    return parts.sortWithinPartitions("conv_id", "part").drop("part").mapInArrow(digested, DIGESTS)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _Digest:
    """Running sums over the rows of a conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, turns: list[tuple[str, str]], learned: Iterator[str], chars: int) -> None:
        for role, text in turns:
            self.turns.update(f"{role}\n{text}\n".encode())
        for text in learned:
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.n_turns += len(turns)
        self.chars += chars

    def row(self, conversation: int) -> tuple:
        return conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

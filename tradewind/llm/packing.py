"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has room for so many tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first.  Of the sequences
that have room in every respect, a piece goes to the one that the rule scores
best: the smallest weighted norm of what is left afterwards, or the largest
weighted dot product of the piece's needs with what is left before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.bpe_tables import tokenizer_path
from tradewind.llm.byte_encoder import ByteEncoder
from tradewind.llm.common import in_slices, per_worker, read_table
from tradewind.session import materialize

#: Pieces that one task packs; the more, the fuller the sequences.
PIECES_PER_TASK = 50_000


@dataclass(frozen=True)
class Room:
    """What a sequence holds at most, and how the three kinds of room weigh in a choice."""

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "residual norm"

    def capacity(self) -> np.ndarray:
        """Without bounds of their own, documents and attention are bounded by the tokens."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


def best_fit(lengths: np.ndarray, room: Room) -> np.ndarray:
    """Sequence number of each piece; ``lengths`` must fall and fit a sequence."""
    capacity, weights = room.capacity(), np.array(room.weights)
    if len(lengths) and (room.rule not in ("residual norm", "dot product") or lengths[0] > room.tokens or lengths[0] ** 2 > capacity[2]):
        raise ValueError("unknown rule, or a piece that no sequence has room for")
    smallest = lengths[-1] if len(lengths) else 0
    left, names, used = np.empty((3, 1024)), np.empty(1024, dtype=np.int64), 0
    chosen, sequences = np.empty(len(lengths), dtype=np.int64), 0
    for k, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        after = left[:, :used] - need[:, None]
        fits = np.flatnonzero((after >= 0).all(axis=0)) if used else ()
        if len(fits):
            if room.rule == "residual norm":
                score = -(weights @ (after[:, fits] / capacity[:, None]) ** 2)
            else:
                score = (weights * need / capacity) @ (left[:, fits] / capacity[:, None])
            at = fits[np.argmax(score)]
            left[:, at] -= need
        else:
            if used == len(names):
                left, names = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([names, np.empty_like(names)])
            at, names[used], left[:, used] = used, sequences, capacity - need
            sequences, used = sequences + 1, used + 1
        chosen[k] = names[at]
        if left[0, at] < smallest or left[1, at] < 1 or left[2, at] < smallest**2:  # no room for any piece to come
            used -= 1
            left[:, at], names[at] = left[:, used], names[used]
    return chosen


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents as token ids with ``end_id`` behind, cut to ``most`` tokens.

    Only longer documents are cut; the first piece takes the remainder.  A null
    text is a document of the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(f"byte-level encoder {tokenizer}", lambda: ByteEncoder(tokenizer))
        for batch in in_slices(batches, 1):
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or "", special=True), end_id).astype("<u4")
                starts = [0, *range(len(ids) % most or most, len(ids), most)]
                rows += [(doc, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, room: Room) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and their ``offset`` in it.

    Pieces are packed in groups of about :data:`PIECES_PER_TASK`, each in one
    task, so the sequences left part empty are a few per group.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = max(1, round(pieces.count() / PIECES_PER_TASK))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        sequence = best_fit(lengths, room)
        order = np.argsort(sequence, kind="stable")
        table, lengths, sequence = table.take(order), lengths[order], sequence[order]
        ends = np.cumsum(lengths)
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        offsets = ends - lengths - np.repeat((ends - lengths)[first], np.diff(first, append=len(sequence)))
        names = sequence + (TaskContext.get().partitionId() << 32)
        yield from table.append_column("sequence_id", pa.array(names)).append_column("offset", pa.array(offsets)).to_batches(10_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return pieces.select(columns).repartition(groups).mapInArrow(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, room: Room, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Texts are tokenized once; what is packed is a table of piece lengths.  An
    empty table gives no pieces.  Other columns are not used.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer, end_id, room.tokens, id_col, text_col), "pieces"), room)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), Room(1024), end_id=2)

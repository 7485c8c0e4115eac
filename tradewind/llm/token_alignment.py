"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how often tokens meet.

A text is encoded by a byte-level tokenizer (A) and a sentencepiece model (B).
Both give a sorted list of byte offsets at which tokens end.  Merging the two
lists says which tokens overlap, and the offsets in both lists cut the text
into groups.  A merge path divides that work evenly: the pieces end where the
merge has taken a given number of offsets, which a binary search along a
diagonal finds without merging anything before it, so neither a very long text
nor many short ones make a piece larger.

Texts are handled in slices of bounded size.  A slice lists its different token
pairs once, so what Spark adds up and joins is a small part of all overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.bpe_tables import tokenizer_path
from tradewind.llm.byte_encoder import ByteEncoder
from tradewind.llm.common import in_slices, per_worker, read_table
from tradewind.session import materialize

#: Bytes of text whose tokens are aligned, listed and joined together.
SLICE_BYTES = 2 << 20
#: Token ends that one piece of a merge takes.
PIECE_ENDS = 1 << 16

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "slice long, links binary, pairs array<long>, pair_links array<long>")


def merge_path(a: np.ndarray, b: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """How many of the first ``taken`` values of the merged lists come from ``a``, which goes first among equals."""
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        ahead = unsure.copy()
        ahead[unsure] = a[middle[unsure]] <= b[(taken - middle - 1)[unsure]]
        low, high = np.where(ahead, middle + 1, low), np.where(unsure & ~ahead, middle, high)
    return low


def _merged_piece(a: np.ndarray, b: np.ndarray, first_a: int, first_b: int) -> list[np.ndarray]:
    """Overlaps that end in a piece: numbers of both tokens, end, and whether both tokens end there."""
    ends = np.concatenate([a, b])
    order = np.argsort(ends, kind="stable")
    ends, from_b = ends[order], order >= len(a)
    b_before = np.cumsum(from_b) - from_b
    again = np.diff(ends, prepend=-1) == 0
    links = [first_a + np.arange(len(ends)) - b_before, first_b + b_before, ends, np.append(again[1:], False)]
    return [column[~again] for column in links]


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, ...]:
    """All overlaps of two cuts of the same bytes, given where their tokens end.

    Returns the number of the token in ``a`` and in ``b``, where the overlap
    ends, and whether it closes a group.  Pieces are merged independently; an
    end that both lists have may fall on both sides of a border, which the
    stitching mends.
    """
    taken = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    at_a = merge_path(a, b, taken)
    at_b = taken - at_a
    pieces: list[list[np.ndarray]] = []
    for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:]):
        links = _merged_piece(a[i:j], b[k:m], i, k)
        if pieces and links[2][0] == pieces[-1][2][-1]:
            pieces[-1][3][-1] = True
            links = [column[1:] for column in links]
        if len(links[0]):
            pieces.append(links)
    if not pieces:
        return (*np.empty((3, 0), dtype=np.int64), np.empty(0, dtype=bool))
    return tuple(map(np.concatenate, zip(*pieces)))


class TokenAligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: str) -> None:
        import sentencepiece

        self.encoder = ByteEncoder(byte_tokenizer)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = [self.encoder.token_bytes.get(i, b"") for i in range(max(self.encoder.token_bytes) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        # Every id as text with each separator behind it, to write groups by lookup.
        names = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{i}{mark}" for i in range(names) for mark in ",|;"], dtype=object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and by B; none where the tokens' bytes don't spell a space and the text."""
        if text:
            data = f" {text}".encode()
            a, b = self.encoder.encode(f" {text}", special=False), self.pieces.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == data == b"".join(map(self.a_bytes.__getitem__, a.tolist())):
                return a.astype(np.int64), np.array(b, dtype=np.int64)
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """The columns of :data:`ALIGNED` from ``n_a`` on, but for the slice's number."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens], dtype=np.int64) for side in (0, 1))
        a, b = (np.concatenate([pair[side] for pair in tokens]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        of_a, of_b, ends, closes = overlaps(a_ends, b_ends)

        text_ends = np.append(0, a_ends)[np.cumsum(n_a)]
        last_link = np.searchsorted(ends, text_ends, side="right")
        n_links = np.diff(last_link, prepend=0)
        n_groups = np.diff(np.append(0, np.cumsum(closes))[last_link], prepend=0)

        pairs, place, pair_links = np.unique(a[of_a] << 32 | b[of_b], return_inverse=True, return_counts=True)
        place = place.astype("<i4")
        links = [pa.compress(place[end - n : end].tobytes(), codec="zstd", asbytes=True) for n, end in zip(n_links, last_link)]
        others = [None] * (len(texts) - 1)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
            "groups": self._written_groups(a, b, a_ends, b_ends, ends[closes], np.cumsum(n_a + n_b)),
            "links": links, "pairs": [pairs, *others], "pair_links": [pair_links, *others],
        }

    def _written_groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, group_ends: np.ndarray, text_tokens: np.ndarray) -> list[str]:
        """Groups of each text, A's ids before B's: ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        line = np.empty(len(a) + len(b), dtype=np.int64)
        line[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a * 3 + (np.diff(group_a, append=-1) != 0)
        line[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b * 3 + 2 * (np.diff(group_b, append=-1) != 0)
        return ["".join(self.written[line[start:end]])[:-1] for start, end in zip([0, *text_tokens], text_tokens)]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its groups of tokens and its overlaps, as :data:`ALIGNED` lists them.

    ``groups`` holds the ids as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds each
    overlap as its place among the ``pairs`` of the slice, which stand in one
    row of the slice with how often each occurs there.  Null and empty texts,
    and texts that a tokenizer doesn't give back byte for byte, have no tokens.
    Repeated rows are aligned and counted each; other columns are not used.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_worker(f"aligner {byte_tokenizer} {piece_model}", lambda: TokenAligner(byte_tokenizer, piece_model))
        first = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(in_slices(batches, 1, SLICE_BYTES)):
            columns = aligner.align(batch.column(1).to_pylist()) | {"doc_id": batch.column(0), "slice": [first + n] * batch.num_rows}
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    long, longs = pa.int64(), pa.list_(pa.int64())
    kinds = [long, long, long, long, long, pa.string(), long, pa.binary(), longs, longs]
    schema = pa.schema(zip([field.split()[0] for field in ALIGNED.split(", ")], kinds))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(aligned, ALIGNED)


def pair_totals(aligned: DataFrame) -> DataFrame:
    """``(pair, total, best)``: overlaps of each id pair in all texts, and whether no other A id meets the B id more often."""
    listed = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("listed"))
    totals = listed.groupBy(F.col("listed.pairs").alias("pair")).agg(F.sum("listed.pair_links").alias("total"))
    totals = totals.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    return totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``: overlaps that are the best of their B id, and the sum of their pairs' totals.

    ``aligned`` is read several times, so it should be a written table.  A pair
    is looked up once for each slice that has it, not for each overlap.
    """
    listed = aligned.where("pairs is not null").select(F.col("slice").alias("asked_by"), F.posexplode("pairs").alias("place", "pair"))
    answers = listed.join(pair_totals(aligned), "pair").select("asked_by", "place", "total", "best")
    docs = aligned.drop("pairs", "pair_links", "groups")
    kept = [name for name in docs.columns if name not in ("slice", "links")]

    def counted(docs: pa.Table, answers: pa.Table) -> pa.Table:
        total, best = np.zeros((2, answers.num_rows), dtype=np.int64)
        place = answers["place"].to_numpy()
        total[place], best[place] = answers["total"].to_numpy(), answers["best"].to_numpy()
        sums = []
        for links, n in zip(docs["links"], docs["n_links"].to_pylist()):
            at = np.frombuffer(pa.decompress(links.as_buffer(), 4 * n, codec="zstd"), dtype="<i4")
            sums.append((best[at].sum(), total[at].sum()))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return docs.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.groupBy("slice").cogroup(answers.groupBy("asked_by")).applyInArrow(counted, f"{schema}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token groups, as a digest, with the corpus-wide counts of its overlaps."""
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))

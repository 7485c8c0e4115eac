"""Log probabilities of whole texts, by words counted one by one and by a context tree over their bytes.

Texts are handled in slices of bounded size.  A slice lists its different words
and grams (a byte with the bytes before it) once with their counts.  Spark adds
the lists up to the counts of the corpus, and each slice looks up its own words
and grams, a small part of what its texts hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import fold_of, in_slices, read_table
from tradewind.llm.context_tree import gram_scores, grams
from tradewind.session import materialize

#: The end of a text, as a word; no other word holds white space.
END = "\n"
#: Bytes of text that list their words and grams together, and that are taken apart at once.
SLICE_BYTES, PART_BYTES = 32 << 20, 2 << 20
#: Words or grams that a slice may list more than once before they are added up.
LISTED = 1 << 18

SLICED = "slice long, texts binary, words array<string>, word_counts array<long>, grams array<long>, gram_counts array<long>"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Text and spelling of each word of lower-cased texts and of each end; words are cut at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    ends = pa.array([END] * len(texts), pa.string())
    return np.append(rows.filter(real).to_numpy(), np.arange(len(texts))), pa.concat_arrays([words.filter(real), ends])


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


class _Lists:
    """Different words and grams of a slice with how often they occur in texts to learn from."""

    def __init__(self) -> None:
        self.size, self.words, self.grams = 0, [], []

    def add(self, texts: pa.Array, learn: np.ndarray) -> None:
        self.size += texts.nbytes
        lowered = _lowered(texts)
        rows, words = _words(lowered)
        coded = words.dictionary_encode()
        n = np.bincount(coded.indices.to_numpy(), weights=learn[rows], minlength=len(coded.dictionary))
        self.words = _merged([*self.words, pa.table({"of": coded.dictionary, "n": n.astype(np.int64)})])
        for code, text in grams(lowered.cast(pa.binary()).to_pylist()):
            for learned in (False, True):
                different, n = np.unique(code[learn[text] == learned], return_counts=True)
                self.grams = _merged([*self.grams, pa.table({"of": different, "n": n * learned})])

    def row(self, number: int) -> pa.RecordBatch:
        words, codes = _summed(self.words), _summed(self.grams).sort_by("of")
        return _batch([number], [None], *(_listed(table[column]) for table in (words, codes) for column in ("of", "n")))


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("of", use_threads=False).aggregate([("n", "sum")]).rename_columns(["of", "n"])


def _merged(tables: list[pa.Table]) -> list[pa.Table]:
    """The same counts in one table once those behind the first outgrow it, so that lists never take much more room than their sum."""
    rows = sum(table.num_rows for table in tables[1:])
    return [_summed(tables)] if rows > max(tables[0].num_rows, LISTED) else tables


def _listed(values: pa.ChunkedArray) -> pa.Array:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.combine_chunks())


def _batch(*columns) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.string()), *[pa.list_(pa.int64())] * 3]
    return pa.RecordBatch.from_arrays([pa.array(c, k) if isinstance(c, list) else c for c, k in zip(columns, kinds)], names=[field.split()[0] for field in SLICED.split(", ")])


def _packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes; whole texts are written and shuffled once, so their size counts."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of packed ids and texts with the number of their slice, and a row with the lists of each slice."""
    number, lists = TaskContext.get().partitionId() << 32, _Lists()
    for batch in in_slices(batches, 1, PART_BYTES):
        if not batch.num_rows:
            continue
        lists.add(batch.column(1), batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64))
        yield _batch([number], [_packed(batch.select([0, 1]))], *[[None]] * 4)
        if lists.size > SLICE_BYTES:
            yield lists.row(number)
            number, lists = number + 1, _Lists()
    if lists.size or lists.words:
        yield lists.row(number)


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` for every document.

    ``learn`` says of a row of ``docs`` whether the models learn from it.
    ``base_score`` is the log10 probability under smoothed word frequencies and
    ``score`` the one of the lower-cased text and its end under the context
    tree, which ``bits_per_byte`` gives as a code length.  A null text counts as
    empty, that is, as an end alone.  Repeated rows are scored each for itself.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    sliced = materialize(texts.mapInArrow(_sliced, SLICED), "sliced-texts")
    lists = sliced.where("words is not null")

    listed_words = lists.select(F.explode(F.arrays_zip("words", "word_counts")).alias("w"))
    words = materialize(listed_words.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.word_counts").alias("n")), "word-counts")
    total = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("different")).first()
    train_tokens = total.n or 0
    scale = math.log10(train_tokens + 0.5 * (total.different + 1))
    listed_grams = lists.select(F.explode(F.arrays_zip("grams", "gram_counts")).alias("g"))
    counts = materialize(listed_grams.groupBy(F.col("g.grams").alias("gram")).agg(F.sum("g.gram_counts").alias("n")), "gram-counts")

    asked = lambda column, key: lists.select(F.col("slice").alias("asked_by"), F.posexplode(column).alias("place", key))
    answers = asked("words", "word").join(words, "word").select("asked_by", F.lit(True).alias("is_word"), "place", F.col("n").cast("double").alias("value")).union(
        asked("grams", "gram").join(gram_scores(counts), "gram").select("asked_by", F.lit(False), "place", "score"))

    def summed(slice_rows: pa.Table, answers: pa.Table) -> pa.Table:
        listed = slice_rows.filter(pc.is_valid(slice_rows["words"]))
        names, codes = (listed[c].combine_chunks().flatten() for c in ("words", "grams"))
        is_word, place, value = (answers[c].to_numpy() for c in ("is_word", "place", "value"))
        n, tree = np.zeros(len(names)), np.zeros(len(codes))
        n[place[is_word]], tree[place[~is_word]] = value[is_word], value[~is_word]
        base, codes = np.log10(n + 0.5) - scale, codes.to_numpy()
        done = []
        for packed in slice_rows["texts"].drop_null():
            batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
            size, lowered = batch.num_rows, _lowered(batch.column(1))
            of, words = _words(lowered)
            at = pc.index_in(words, value_set=names).to_numpy()
            sums, n_bytes = np.zeros(size), pc.binary_length(lowered).to_numpy() + 1
            for code, text in grams(lowered.cast(pa.binary()).to_pylist()):
                sums += np.bincount(text, weights=tree[np.searchsorted(codes, code)], minlength=size)
            done.append(pa.table({
                "doc_id": batch.column(0), "n_tokens": np.bincount(of, minlength=size), "n_known": np.bincount(of, weights=n[at] > 0, minlength=size).astype(np.int64),
                "train_tokens": np.full(size, train_tokens), "base_score": np.bincount(of, weights=base[at], minlength=size), "score": sums,
                "bits_per_byte": -sums * math.log2(10) / n_bytes}))
        return pa.concat_tables(done)

    return sliced.select("slice", "texts", "words", "grams").groupBy("slice").cogroup(answers.groupBy("asked_by")).applyInArrow(
        summed, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from four fifths of them; the rest is held out."""
    held_out = fold_of("doc_id", 5) == 1
    scores = text_scores(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

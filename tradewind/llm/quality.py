"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its covariance
is shrunk towards the covariance of both classes and towards a diagonal, so
few or nearly constant rows still give a proper inverse.  The score is the
posterior of the good class: the difference of the log densities, whose
Mahalanobis distances come from Cholesky factors made once, plus the log odds
of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import fold_of, in_slices, read_table
from tradewind.session import materialize

#: The statistics, in the order of :func:`text_statistics`.
STATISTICS = ("word length", "word length spread", "capitals", "digits", "sentence marks", "other marks", "repeated marks",
              "lone letters", "line breaks", "repeated words", "repeated neighbours", "byte entropy")
#: Each text is measured as if so many usual bytes and words stood beside it,
#: so that a few words don't give extreme shares.
USUAL_BYTES, USUAL_WORDS = 100, 20


def _share(part: float, whole: float, usual: float, weight: int) -> float:
    """Log odds of a share that is drawn towards the usual one."""
    share = (part + weight * usual) / (whole + weight)
    return float(np.log(share / max(1 - share, 1e-6)))


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; a null text counts as empty.

    Lengths enter as logarithms and shares as log odds, which brings both
    nearer to the Gaussian shape that the discriminant takes for granted.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, dtype=np.uint8)
    size, counts = len(data), np.bincount(raw, minlength=256)
    capitals, digits = int(counts[65:91].sum()), int(counts[48:58].sum())
    sentence = int(counts[[39, 44, 46, 58, 59, 63]].sum())
    letters = capitals + int(counts[97:123].sum() + counts[128:].sum())
    marks = size - letters - digits - int(counts[:33].sum())
    same = raw[1:][raw[1:] == raw[:-1]]
    repeated = int(((same > 32) & (same < 48) | (same > 57) & (same < 65) | (same > 90) & (same < 97) | (same > 122) & (same < 128)).sum())
    words = data.split()
    n = len(words)
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=n)
    length = (lengths.sum() + 6 * USUAL_WORDS) / (n + USUAL_WORDS)
    spread = (((lengths - length) ** 2).sum() + 9 * USUAL_WORDS) / (n + USUAL_WORDS)
    share = counts[counts > 0] / max(size, 1)
    entropy = (-(share * np.log2(share)).sum() * size + 4.2 * USUAL_BYTES) / (size + USUAL_BYTES)
    return [float(np.log(length)), float(np.log(spread)),
            _share(capitals, letters, 0.03, USUAL_BYTES), _share(digits, size, 0.002, USUAL_BYTES),
            _share(sentence, size, 0.02, USUAL_BYTES), _share(marks - sentence, size, 0.002, USUAL_BYTES),
            _share(repeated, size, 0.001, USUAL_BYTES), _share(int((lengths == 1).sum()), n, 0.03, USUAL_WORDS),
            _share(int(counts[10]), n, 0.02, USUAL_WORDS), _share(n - len(set(words)), n, 0.1, USUAL_WORDS),
            _share(sum(map(bytes.__eq__, words, words[1:])), n, 0.005, USUAL_WORDS), float(entropy)]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, x)`` with the statistics of every document."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            rows = [text_statistics(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        measured, "doc_id long, x array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians with the inverses of their Cholesky factors."""

    means: np.ndarray  # (2, d)
    whiteners: np.ndarray  # (2, d, d)
    offsets: np.ndarray  # log prior less half the log determinant, by class

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(rows: DataFrame, to_pooled: float = 0.1, to_diagonal: float = 0.05) -> QuadraticDiscriminant:
    """Fit on every row of ``(x, label)``; null labels are left out.

    Counts, sums and sums of products per class are all that reaches Spark's
    driver.  A class without rows takes the pooled Gaussian; without any rows
    the score is one half everywhere.
    """
    d = len(STATISTICS)
    x = lambda i: F.col("x")[i]
    sums: list[Column] = [F.count("*"), *(F.sum(x(i)) for i in range(d)), *(F.sum(x(i) * x(j)) for i in range(d) for j in range(i + 1))]
    totals = {int(r[0]): np.array(r[1:], dtype=np.float64) for r in rows.where("label in (0, 1)").groupBy("label").agg(*sums).collect()}
    lower = np.tril_indices(d)

    def moments(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, mean, second = total[0], total[1 : d + 1] / total[0], np.zeros((d, d))
        second[lower] = total[d + 1 :] / n
        return mean, second + np.tril(second, -1).T - np.outer(mean, mean)

    if not totals:
        return QuadraticDiscriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2))
    everything = sum(totals.values())
    pooled_mean, around_all = moments(everything)
    within = sum(t[0] * moments(t)[1] for t in totals.values()) / everything[0]
    floor = 1e-4 + 1e-3 * np.diag(around_all)
    means, whiteners, offsets = [], [], []
    for label in (0, 1):
        n = totals[label][0] if label in totals else 0
        mean, own = moments(totals[label]) if n else (pooled_mean, within)
        trust = n / (n + 2 * d)  # few rows lean on both classes
        pool = max(to_pooled, 1 - trust)
        covariance = (1 - pool) * own + pool * within
        covariance = (1 - to_diagonal) * covariance + np.diag(to_diagonal * np.diag(covariance) + floor)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((n + 1) / (everything[0] + 2)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(np.stack(means), np.stack(whiteners), np.array(offsets))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on the statistics of the documents that ``labels``, a table of ``(doc_id, label)``, marks."""
    known = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["label"].alias("label"))
    return fit_discriminant(measured.join(known, "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every document; ``score`` is the probability of label 1.

    ``labels`` has ``(doc_id, label)`` for the documents to learn from.  Texts
    are read once; their statistics are kept as a table.
    """
    measured = materialize(with_statistics(docs, id_col, text_col), "statistics")
    model = fit_quality(measured, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            score = model.score(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return measured.mapInArrow(scored, "doc_id long, score double, predicted int")


def labelled(spark: SparkSession, folder: str, kind: str, folds: int, held_out: int) -> DataFrame:
    """``(doc_id, label)`` of a folder's labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", folds) != held_out)
    return labels.select("doc_id", F.col(kind).alias("label")).where("label is not null")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest is held out."""
    scores = quality_scores(read_table(spark, folder, "documents"), labelled(spark, folder, "quality", 3, 1))
    return scores.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted")

"""Context-tree weighting over the bytes of texts.

A byte is eight binary choices.  For each choice, every context of up to
``DEPTH`` preceding bytes keeps a Krichevsky-Trofimov estimate, and a node
weighs its own estimate against the contexts one byte longer by how well each
describes the corpus.  Contexts run on across spaces and line breaks; before a
text, and behind it, stands a byte that no text holds.

The tree holds every context that the corpus has.  A byte with its context, a
gram, is one number with the latest byte of the context first, so contexts that
end alike are neighbours.  Those that end with the same two bytes form a branch
that one task weighs; what lies above the branches has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of context at most, and how many of them the contexts of a branch share.
DEPTH, BRANCH = 4, 2
#: Stands before and behind each text; UTF-8 has no such byte.
BORDER = 0xFF
#: Grams that are put together at once.
PIECE = 1 << 18


def grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The gram of every byte of the texts and of the end of each, and the text it is in, ``PIECE`` at a time.

    A gram takes eight times the room of its byte, and more while it is put together.
    """
    data = np.frombuffer((bytes([BORDER]) * DEPTH).join([b"", *texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    for start in range(0, ends[-1], PIECE):
        stop = min(start + PIECE, ends[-1])
        text = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, start, stop), prepend=start))
        at = np.arange(start, stop) + DEPTH + text * (DEPTH - 1)
        code = data[at].astype(np.int64)
        for back in range(1, DEPTH + 1):
            code |= data[at - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
        yield code, text


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight steps up."""
    y = x + 8
    steps = np.log(x)
    for i in range(1, 8):
        steps += np.log(x + i)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


class Level:
    """All nodes of one depth: counts, and the log probability by their own estimate and by the contexts below."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> None:
        self.zeros, self.ones = zeros, ones
        own = _log_estimate(zeros, ones)
        self.weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.trust = np.ones(len(own)) if below is None else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))

    def mixed(self, node: np.ndarray, bit: np.ndarray, below: np.ndarray | float) -> np.ndarray:
        """Probability of each bit at its node, given the one that longer contexts say."""
        zeros, ones, trust = self.zeros[node], self.ones[node], self.trust[node]
        return trust * (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1) + (1 - trust) * below


def _choices(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of a byte's eight choices: which one it is, as 1 followed by the bits before it, and the bit chosen."""
    byte, level = code & 0xFF, np.arange(8)[:, None]
    return (1 << level) | byte >> (8 - level), byte >> (7 - level) & 1


def _branch(code: np.ndarray, n: np.ndarray) -> tuple[list[tuple[Level, np.ndarray]], np.ndarray]:
    """Levels of a branch from the deepest up, each with the node of every choice, and the names of the topmost nodes."""
    choice, bit = _choices(code)
    weights, levels, below = np.broadcast_to(n, choice.shape).ravel(), [], None
    for depth in range(DEPTH, BRANCH - 1, -1):
        names, node = np.unique((code >> 8 * (DEPTH + 1 - depth)) << 8 | choice, return_inverse=True)
        node = node.reshape(choice.shape)
        ones = np.bincount(node.ravel(), weights=weights * bit.ravel(), minlength=len(names))
        zeros = np.bincount(node.ravel(), weights=weights, minlength=len(names)) - ones
        if levels:
            deeper, its_node = levels[-1]
            above = np.empty(len(deeper.weighted), dtype=np.int64)
            above[its_node] = node
            below = np.bincount(above, weights=deeper.weighted, minlength=len(names))
        levels.append((Level(zeros, ones, below), node))
    return levels, names


def gram_scores(counts: DataFrame) -> DataFrame:
    """``(gram, score)``: the log10 probability of each gram's byte after its context.

    ``counts`` has ``gram`` and ``n``, how often the corpus has it, which may be
    0; it is read twice.
    """
    branches = counts.groupBy(F.shiftright("gram", 8 * (DEPTH + 1 - BRANCH)))

    def tops(rows: pa.Table) -> pa.Table:
        levels, names = _branch(rows["gram"].to_numpy(), rows["n"].to_numpy())
        top = levels[-1][0]
        node = (names >> 16) << 8 | names & 0xFF  # the same choice after the latest byte alone
        return pa.table({"node": node, "zeros": top.zeros, "ones": top.ones, "below": top.weighted})

    # At most one row for each choice after each byte: 65,280
    sums = branches.applyInArrow(tops, "node long, zeros double, ones double, below double").groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    trunk = np.zeros((3, 1 << 16))
    trunk[:, sums["node"].to_numpy()] = [sums[c].to_numpy() for c in ("zeros", "ones", "below")]
    first = Level(*trunk)
    root = Level(*(values.reshape(256, 256).sum(axis=0) for values in (first.zeros, first.ones, first.weighted)))

    def scored(rows: pa.Table) -> pa.Table:
        code = rows["gram"].to_numpy()
        choice, bit = _choices(code)
        chance: np.ndarray | float = 0.0
        for level, node in _branch(code, rows["n"].to_numpy())[0]:
            chance = level.mixed(node, bit, chance)
        chance = first.mixed((code >> 8 * DEPTH) << 8 | choice, bit, chance)
        return pa.table({"gram": code, "score": np.log10(root.mixed(choice, bit, chance)).sum(axis=0)})

    return branches.applyInArrow(scored, "gram long, score double")

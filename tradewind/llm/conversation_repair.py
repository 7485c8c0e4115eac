"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation may start with a system turn and goes on with pairs
of a user and an assistant turn; an empty one is well-formed too.  A
conversation is described by one letter per row, its signature, which names the
row's role and its first fault.  What the rest of a conversation costs depends
only on the letters to come, so conversations that end alike share that part of
an automaton built from the end: sorted by their reversed signatures, each one
adds nodes only for the letters that it doesn't share with the one before it.
A node holds, for each state of the grammar, the cost to go and the edits that
reach it, with the next node as the rest of the audit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import materialize

#: Signature letters: the role (system, user, assistant, other) by line, its first fault by column:
#: none, truncated, duplicate, blank.
LETTERS = {"s": "sSdD", "u": "uUeE", "a": "aAfF", "": "oOgG"}
FAULTS = ["truncated", "duplicate", "blank"]
ROLE_OF = {letter: role for role, letters in LETTERS.items() for letter in letters}

#: States of the grammar, with the role that an inserted or renamed turn takes there and the state it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
NEXT = {START: ("u", AFTER_USER), AFTER_SYSTEM: ("u", AFTER_USER), AFTER_USER: ("a", AFTER_PAIR), AFTER_PAIR: ("u", AFTER_USER)}

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5


@dataclass(frozen=True)
class Node:
    """What a suffix of a signature costs from each state beyond its cheapest one, and the edits at its first row with the state they lead to."""

    costs: tuple[int, ...]
    edits: tuple[tuple[str, int], ...]


def _with_inserts(here: dict[int, tuple[int, str, int]]) -> tuple[Node, int]:
    """A node from the choice of each state at a row, with up to two turns inserted before it; and its least cost.

    Among equal costs the edits that come first in the alphabet win.  No two
    choices of a state begin with the same letter, so later edits don't matter.
    """
    best = []
    for state in range(4):
        choices, at = [], state
        for inserts in range(3):
            if at in here:
                cost, edits, to = here[at]
                choices.append((cost + INSERT * inserts, "I" * inserts + edits, to))
            at = NEXT[at][1]
        best.append(min(choices))
    least = min(cost for cost, _, _ in best)
    return Node(tuple(cost - least for cost, _, _ in best), tuple((edits, to) for _, edits, to in best)), least


#: Behind the last row a conversation must be empty or end with a pair.
END, _ = _with_inserts({START: (0, "", START), AFTER_PAIR: (0, "", AFTER_PAIR)})


@cache
def node(letter: str, rest: tuple[int, ...]) -> tuple[Node, int]:
    """The node of ``letter`` before a suffix with the costs ``rest``, and what it adds to the least cost."""
    role, fault = ROLE_OF[letter], LETTERS[ROLE_OF[letter]].index(letter)
    here = {}
    for state in range(4):
        choices = [(DELETE + rest[state], "D", state)]
        if fault < 2:
            extra, (wanted, to) = TRUNCATED * fault, NEXT[state]
            choices.append((RENAME + extra + rest[to], "R", to))
            if role == wanted:
                choices.append((KEEP + extra + rest[to], "K", to))
            elif role == "s" and state == START:
                choices.append((KEEP + extra + rest[AFTER_SYSTEM], "K", AFTER_SYSTEM))
        here[state] = min(choices)
    return _with_inserts(here)


class SuffixPath:
    """The nodes of one signature from its end, of which the next one reuses the common part."""

    def __init__(self) -> None:
        self.reversed, self.nodes, self.costs = "", [END], [0]

    def repair(self, reversed_signature: str) -> tuple[int, str]:
        """Least cost and audit of a conversation."""
        shared = len(os.path.commonprefix([self.reversed, reversed_signature]))
        del self.nodes[shared + 1 :], self.costs[shared + 1 :]
        for letter in reversed_signature[shared:]:
            first, least = node(letter, self.nodes[-1].costs)
            self.nodes.append(first)
            self.costs.append(self.costs[-1] + least)
        self.reversed = reversed_signature
        state, audit = START, []
        for at in reversed(self.nodes):
            edits, state = at.edits[state]
            audit.append(edits)
        return self.costs[-1] + self.nodes[-1].costs[START], "".join(audit)


def diagnose(rows: DataFrame) -> DataFrame:
    """``(place, conv_id, turn, role, text, letter)`` for every row of ``conv_id, turn, role, text``.

    ``place`` numbers all rows by conversation and turn, those without a turn
    first and equal turns by role and text.  ``letter`` names role and first
    fault: blank (nothing but white space), duplicate (an earlier row has the
    same role and text) or truncated (the last character ends no sentence).
    Null roles and texts count as one space; rows without ``conv_id`` are one
    conversation.  Other columns are not used.  The result reads a table that
    this function writes.
    """
    space = F.lit(" ")
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role"]
    # Ranges share a conversation of any length among tasks, and row numbers that rise from task to task keep its order.
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id())
    digest = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256))
    placed = materialize(placed.withColumn("digest", digest), "turns")
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit("\t\n\x0b\x0c\r ")), F.lit(1))
    fault = F.when(last == "", 3).when(F.col("first").isNull(), 2).when(~last.isin(".", "!", "?"), 1).otherwise(0)
    return placed.join(first, "place", "left").select("place", "conv_id", "turn", "role", "text", _letter(F.col("role"), fault).alias("letter"))


def _letter(role: Column, fault: Column) -> Column:
    letters = F.lit(LETTERS[""])
    for initial in "sua":
        letters = F.when(role.startswith(initial), LETTERS[initial]).otherwise(letters)
    return F.substring(letters, fault + 1, F.lit(1))


def find_repairs(diagnosed: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits with their cost.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``
    and ``runs``, where its rows lie.  ``gaps`` counts the missing turn numbers
    between the first and the last, ``illegal`` the neighbours whose roles may
    not follow each other.  ``audit`` has one letter per edit in order: K keeps
    a row, R gives it the role due there, D deletes it, I inserts an empty turn.
    """
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    turns = diagnosed.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("of")).agg(gaps.alias("gaps"))
    runs = diagnosed.select("place", "conv_id", "letter").repartitionByRange("place").sortWithinPartitions("place").mapInArrow(
        _runs, "conv_id long, first long, letters string")
    words = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("runs")).select(
        "conv_id", F.reverse(F.array_join("runs.letters", "")).alias("reversed"),
        F.transform("runs", lambda run: F.struct(run["first"].alias("first"), F.length(run["letters"]).alias("size"))).alias("runs"))
    repairs = words.repartitionByRange("reversed", "conv_id").sortWithinPartitions("reversed").mapInArrow(_repairs, REPAIRS)
    return turns.join(repairs, F.col("of").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "runs")


REPAIRS = ("conv_id long, truncated long, duplicate long, blank long, illegal long, cost long, audit string, "
           "runs array<struct<first: long, size: int>>")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters of neighbouring rows of a conversation, joined."""
    for batch in batches:
        if not batch.num_rows:
            continue
        place, of = batch.column(0).to_numpy(), batch.column(1)
        same = pc.fill_null(pc.equal(of[1:], of[:-1]), False).to_numpy(zero_copy_only=False)
        same |= of[1:].is_null().to_numpy(zero_copy_only=False) & of[:-1].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, ~same | (np.diff(place) != 1)))
        letters = "".join(batch.column(2).to_pylist())
        runs = [letters[a:b] for a, b in zip(starts, [*starts[1:], len(letters)])]
        yield pa.RecordBatch.from_arrays([of.take(pa.array(starts)), pa.array(place[starts]), pa.array(runs)], names=["conv_id", "first", "letters"])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, legal = SuffixPath(), {"su", "ua", "au"}
    for batch in batches:
        found = []
        for signature in batch.column(1).to_pylist():
            roles = [ROLE_OF[letter] for letter in reversed(signature)]
            faults = [sum(map(signature.count, letters)) for letters in list(zip(*LETTERS.values()))[1:]]
            illegal = sum(a + b not in legal for a, b in zip(roles, roles[1:]))
            found.append((*faults, illegal, *path.repair(signature)))
        columns = zip(*found) if found else [[]] * 6
        kinds = [pa.int64()] * 5 + [pa.string()]
        arrays = [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds)), batch.column(2)]
        yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", *FAULTS, "illegal", "cost", "audit", "runs"])


def apply_repairs(diagnosed: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, line, role, text)``: the turns of all conversations after their repairs, ``line`` counting from 0.

    Conversations of which nothing is left have no row.
    """
    edits = repairs.select("conv_id", "audit", "runs").mapInArrow(_edits, "conv_id long, line long, place long, due string")
    said = diagnosed.select("place", "role", "text")
    kept = edits.where("place is not null").join(said, "place").select("conv_id", "line", F.coalesce("due", "role").alias("role"), "text")
    return kept.unionByName(edits.where("place is null").select("conv_id", "line", F.col("due").alias("role"), F.lit("").alias("text")))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn that is left, with the place of its row unless it is new, and its role if that isn't the row's own."""
    for batch in batches:
        for conversation, audit, runs in zip(*(column.to_pylist() for column in batch.columns)):
            edits = np.frombuffer(audit.encode(), dtype="S1")
            places = np.full(len(edits), -1)
            places[edits != b"I"] = np.concatenate([np.arange(run["first"], run["first"] + run["size"]) for run in runs])
            left = edits != b"D"
            edits, places = edits[left], places[left]
            line = np.arange(len(edits))
            # Pairs fill an even number of turns, so an odd number begins with a system turn.
            due = np.where((line - len(line)) % 2 == 0, "user", "assistant")
            columns = [pa.repeat(pa.scalar(conversation, pa.int64()), len(line)), pa.array(line), pa.array(places, mask=places < 0), pa.array(due, pa.string(), mask=edits == b"K")]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "line", "place", "due"])

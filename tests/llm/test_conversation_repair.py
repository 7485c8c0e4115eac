"""Repairs are the cheapest of all edits, and give well-formed conversations."""

from __future__ import annotations

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradewind.llm import conversation_repair as repair

LETTERS = "".join(repair.LETTERS.values())


def cheapest(signature: str) -> tuple[int, str]:
    """Least cost and first audit by trying all edits, with no more than three turns inserted in a row."""

    @cache
    def rest(at: int, roles: str, inserted: int) -> tuple[int, str]:
        # ``roles`` holds no more than what the grammar needs: nothing, a system turn, or the last turn of pairs.
        found = [(0, "")] if at == len(signature) and roles in ("", "a") else []
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]

        def then(cost: int, edit: str, *state) -> None:
            if further := rest(*state):
                found.append((cost + further[0], edit + further[1]))

        if inserted < 3:
            then(5, "I", at, after, inserted + 1)
        if at < len(signature):
            role, fault = repair.ROLE_OF[signature[at]], repair.LETTERS[repair.ROLE_OF[signature[at]]].index(signature[at])
            then(2, "D", at + 1, roles, 0)
            if fault < 2:
                then(1 + 5 * fault, "R", at + 1, after, 0)
                if role == after or (role == "s" and roles == ""):
                    then(5 * fault, "K", at + 1, role, 0)
        return min(found, default=())

    return rest(0, "", 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(LETTERS), min_size=1, max_size=9), min_size=1, max_size=5))
def test_costs_and_audits(signatures):
    path = repair.SuffixPath()
    for signature in signatures:
        assert path.repair(signature[::-1]) == cheapest(signature)


#: Made-up turns: all faults, missing and repeated turns, other roles, white space of all kinds.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 5, "assistant", "No one asked."), (2, 3, "user", "\t\r\n "), (2, None, "user", None), (2, 5, "assistant", "No one asked."),
    (3, 0, "user", "cut sho"), (3, 1, "assistant", "Sure. \n"), (3, 1, "assistant", "Sure. \n"), (3, 7, "tool", "Done!"),
    (4, None, None, None), (None, 1, "user", "Who am I?"), (None, 2, "assistant", "You."),
    *((5, n, "user" if n % 3 else "assistant", f"Line {n}.") for n in range(40)),
]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, place int")
    diagnosed = repair.diagnose(rows)
    repairs = repair.find_repairs(diagnosed)
    return {r.conv_id: r for r in repairs.collect()}, repair.apply_repairs(diagnosed, repairs).orderBy("conv_id", "line").collect()


def test_faults(repaired):
    reports, _ = repaired
    faults = {of: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for of, r in reports.items() if of != 5}
    assert faults == {1: (0, 0, 0, 0, 0), 2: (1, 2, 1, 0, 2), 3: (5, 0, 1, 1, 2), 4: (0, 1, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    assert (reports[1].audit, reports[3].audit, reports[4].audit, reports[None].cost) == ("KKK", "DRDR", "D", 0)


def test_repaired_turns(repaired):
    reports, turns = repaired
    for of, report in reports.items():
        own = [t for t in turns if t.conv_id == of]
        assert [t.line for t in own] == list(range(len(own))) and len(own) == len(report.audit.replace("D", ""))
        assert re.fullmatch(r"(s?(ua)+)?", "".join(t.role[0] for t in own))
        assert sum(t.text == "" for t in own) == report.audit.count("I")
    assert [(t.role, t.text) for t in turns if t.conv_id == 1] == [r[2:] for r in ROWS[:3]]


def test_empty_table(spark):
    diagnosed = repair.diagnose(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    repairs = repair.find_repairs(diagnosed)
    assert repairs.count() == 0 and repair.apply_repairs(diagnosed, repairs).count() == 0

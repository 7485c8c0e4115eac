"""Merge tables of byte-pair tokenizers, read from their tokenizers files."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

#: White space as Unicode defines it; Python's ``\s`` has four control characters more.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges with tokens as ids.

    ``rank_of`` maps a pair, written ``left << 20 | right``, to its rank;
    ``merged`` lists the id that each rank makes.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merged: list[int] = []
        self.rank_of: dict[int, int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.rank_of[self.ids[left] << 20 | self.ids[right]] = rank
            self.merged.append(self.ids[left + right])

    def merge(self, symbols: Iterable[int]) -> tuple[list[int], int]:
        """Merge a word's symbols; the ids that remain and the number of merges.

        A heap holds the ranks of adjacent pairs, leftmost first among equals,
        and a linked list the symbols that are left.  A popped entry counts
        only if its pair still stands there.
        """
        ids, rank_of, merges = list(symbols), self.rank_of, 0
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [rank_of[pair] << 32 | i for i, pair in enumerate(a << 20 | b for a, b in zip(ids, ids[1:])) if pair in rank_of]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if ids[i] < 0 or j >= size or rank_of.get(ids[i] << 20 | ids[j]) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            k = after[i] = after[j]
            merges += 1
            if k < size:
                before[k] = i
                if (r := rank_of.get(ids[i] << 20 | ids[k])) is not None:
                    heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank_of.get(ids[h] << 20 | ids[i])) is not None:
                heappush(heap, r << 32 | h)
        return [x for x in ids if x >= 0], merges

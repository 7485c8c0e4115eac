"""Token ids of a byte-level tokenizer, fast and for texts of any shape."""

from __future__ import annotations

import numpy as np
import regex

from tradewind.llm.bpe_tables import SPACE, MergeTable, byte_letters

#: How byte-level tokenizers cut a text into words, as tiktoken writes it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space longer than this is merged apart from the rest, as tiktoken's split runs out of stack on it.
LONG_SPACE = 50_000


class ByteEncoder:
    """tiktoken with the vocabulary of a byte-level tokenizers file: the same ids, several times faster."""

    def __init__(self, path: str) -> None:
        import tiktoken

        self.table = MergeTable(path)
        of_letter = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(of_letter[c] for c in token): i for token, i in self.table.ids.items() if token not in self.table.special}
        if any(a >= b for a, b in zip(self.table.merged, self.table.merged[1:])):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.byte_ids = [self.table.ids[letter] for letter in byte_letters()]
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.table.special)
        self.long_space = regex.compile(rf"[{SPACE}]{{{LONG_SPACE},}}+")

    def encode(self, text: str, special: bool) -> np.ndarray:
        """Ids of ``text``; special tokens written in it count as such only if ``special``."""
        allowed = "all" if special else set()
        if len(text) < LONG_SPACE or not self.long_space.search(text):
            return self.quick.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        parts, start = [], 0
        for run in self.long_space.finditer(text):
            # The last white space before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            parts.append(self.quick.encode_to_numpy(text[start : run.start()], allowed_special=allowed, disallowed_special=()))
            parts.append(np.array(self.table.merge(map(self.byte_ids.__getitem__, text[run.start() : end].encode()))[0], dtype=np.uint32))
            start = end
        return np.concatenate([*parts, self.quick.encode_to_numpy(text[start:], allowed_special=allowed, disallowed_special=())])

"""Token counts of whole texts under a byte-level byte-pair tokenizer.

A text is cut before every space that a word follows.  The tokenizer's own
split never reaches over such a cut, so each part has its count whatever
stands around it, and a worker merges a part it has met before only once.
The number of tokens is the number of bytes less the merges made.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.bpe_tables import SPACE, MergeTable, byte_letters, tokenizer_path
from tradewind.llm.common import in_slices, per_worker, read_table

#: How byte-level tokenizers cut a text into words before merging.
WORDS = rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"""
#: Parts that a worker remembers at most; it forgets all of them beyond.
REMEMBERED = 400_000


class TokenCounter(dict):
    """Token count by part of a text; a part is counted when first asked for."""

    def __init__(self, path: str) -> None:
        self.table = MergeTable(path)
        self.byte_ids = [self.table.ids[letter] for letter in byte_letters()]
        self.of_word: dict[str, int] = {}
        self.words = regex.compile(WORDS)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.uneven = regex.compile(rf" (?:[{SPACE}]|$)")
        self.cut = regex.compile(rf" (?=[^{SPACE}])")

    def __missing__(self, part: str) -> int:
        count = 0
        for word in self.words.findall(part):
            if (tokens := self.of_word.get(word)) is None:
                data = word.encode("utf-8", "surrogatepass")
                tokens = len(data) - self.table.merge(map(self.byte_ids.__getitem__, data))[1]
                if len(word) < 64:
                    self.of_word[word] = tokens
            count += tokens
        if len(part) < 64:
            self[part] = count
        return count

    def _plain(self, text: str) -> int:
        if not text:
            return 0
        first, *rest = self.cut.split(text) if self.uneven.search(text) else text.split(" ")
        return self[first] + sum(map(self.__getitem__, map(" ".__add__, rest)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; special tokens written in it count as one each."""
        if len(self) > REMEMBERED:
            self.clear()
            self.of_word.clear()
        pieces = self.special.split(text) if self.special.search(text) else [text]
        return len(pieces) - 1 + sum(map(self._plain, pieces))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library.  ``over_limit`` says whether the text has more than ``limit``
    tokens.  A null text counts as empty.  Other columns are not used.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_worker(f"token counter {tokenizer}", lambda: TokenCounter(tokenizer))
        for batch in in_slices(batches, 1):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tokens = [counter.count(text) for text in texts]
            sizes = [len(text.encode("utf-8", "surrogatepass")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)

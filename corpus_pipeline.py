"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: the session, what the
stage before it kept, and the folder of tables with the labels to learn from.
All but the last return the columns of ``documents``; further columns stay as
they are, whatever their names.  A null text counts as empty, repeated rows are
near copies of each other, and an empty table passes through all stages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.bpe_tables import tokenizer_path
from tradewind.llm.common import read_table, where_score
from tradewind.llm.packing import Room, pack_documents
from tradewind.llm.quality import fit_quality, labelled, text_statistics, with_statistics
from tradewind.llm.secret_ledger import address, mask_secrets, scan_new
from tradewind.llm.simhash_dedup import near_duplicate_groups
from tradewind.llm.toxicity import fit_toxicity
from tradewind.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    model = fit_toxicity(docs, labelled(spark, sf_dir, "toxic", 4, 2))
    return where_score(docs, "text", lambda texts: [score < 0.3 for score in model.score(texts)])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score doesn't reject."""
    model = fit_quality(with_statistics(docs), labelled(spark, sf_dir, "quality", 3, 1))
    return where_score(docs, "text", lambda texts: (model.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)) >= 0.5).tolist() if texts else [])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; rows without an id come last.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    keyed = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed")
    texts = keyed.select("row", F.col("doc.text").alias("text"))
    groups = near_duplicate_groups(texts, shingle_words=3, max_bits=2, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    place = F.struct(F.col("id").isNull(), "id", "row")
    first = keyed.select("row", F.col("doc.doc_id").alias("id")).join(groups, "row").groupBy("component_id").agg(F.min(place)["row"].alias("row"))
    return keyed.join(first, "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought into line.

    Findings belong to a text, not to an id, which may be missing or have several texts.
    """
    found = materialize(scan_new(docs.select("text")).where(F.size("spans") > 0).select("blob", "spans"), "findings")
    placed = docs.select(F.struct("*").alias("doc"), address(F.col("text")).alias("blob")).join(found, "blob", "left")
    masked = mask_secrets(F.col("doc.text"), F.col("spans"))
    length = F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.char_length(masked)).cast(docs.schema["n_chars"].dataType)
    new = {"text": masked, "n_chars": length}
    return placed.select(*(new.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), Room(1024), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each one keeps is a table of its own."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

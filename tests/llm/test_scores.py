"""Quality and toxicity: held-out accuracy, and odd rows.

Insults and their disguises are made up for the tests.
"""

from __future__ import annotations

import gc
import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradewind.llm import quality, toxicity
from tradewind.llm.common import read_table


def held_out(spark, folder, scores, kind):
    labels = read_table(spark, folder, "labels").select("doc_id", F.col(kind).alias("label"))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    return np.array([r.label for r in rows]), np.array([r.predicted for r in rows])


def test_quality_of_held_out_documents(spark, medium):
    scores = quality.document_quality(spark, medium)
    label, predicted = held_out(spark, medium, scores, "quality")
    assert (label == predicted).mean() >= 0.97
    assert scores.count() == read_table(spark, medium, "documents").count()


def test_toxicity_of_held_out_documents(spark, medium):
    scores = toxicity.document_toxicity(spark, medium)
    label, predicted = held_out(spark, medium, scores, "toxic")
    assert predicted[label == 0].mean() <= 0.03
    assert predicted[label == 1].mean() >= 0.5
    assert scores.count() == read_table(spark, medium, "documents").count()


@pytest.fixture(scope="module")
def restorer():
    words = "you are an idiot and such a moron what stupid words the other one said this is not worthless more on it did do i".split()
    return toxicity.Restorer(toxicity.letter_sequences(dict.fromkeys(words, 20)))


@pytest.mark.parametrize("token, words", [
    ("idiot", ["idiot"]), ("1d10t", ["idiot"]), ("idiooot!!", ["idiot"]), ("i.d.i.o.t", ["idiot"]), ("m0r0n,", ["moron"]), ("$tupid", ["stupid"]),
    ("worthless***", ["worthless"]), ("one,other", ["one", "other"]), ("123", []), ("***", []), ("", [])])
def test_restored_words(restorer, token, words):
    assert restorer.words(token) == words


def test_spaced_letters_become_a_word(restorer):
    assert [restorer.words(run) for run in toxicity.spaced_runs("such an i d i o t he is")] == [["idiot"]]


def all_paths(restorer, text):
    """Words of the cheapest way through the lattice, found by trying every one."""
    best = (float("inf"), None)
    for path in itertools.product(*(restorer.choices(text, i) for i in range(len(text)))):
        words = "".join(letter for letter, _ in path).split()
        cost = sum(extra for _, extra in path)
        for word in words:
            edged = f"<{word}>"
            cost += sum(restorer.step(edged[max(i - toxicity.LOOK_BACK, 0) : i], edged[i]) for i in range(1, len(edged)))
        best = min(best, (cost, words))
    return best[1]


@pytest.mark.parametrize("text", ["id iot", "stuupid", "stu-pid", "1d10t", "a m o r o n", "moree on", "s0 i d1d", "an!idiot", "i.d i-o.t", "--", "zzz q"])
def test_decoding_equals_a_search_of_all_paths(restorer, text):
    assert restorer.decode(text) == all_paths(restorer, text)


@pytest.mark.parametrize("text, toxic", [
    ("what a m o r o n", True), ("y o u i d i o t", True), ("such an id iot", True), ("stu-pid", True), ("stuupid words", True), ("you,1d10t!!", True),
    ("i d i o o o t", True), ("one\nm\to r\to n", True), ("plan a b c or d", False), ("i did it", False), ("the more on it", False), ("a i o u", False), ("i do i", False),
    ("i " * 300_000, False), ("i-" * 300_000, False), ("id " * 100_000 + "iot", True)])
def test_disguises_are_seen_and_clean_text_is_not(restorer, text, toxic):
    lexicon = {"idiot": 0.99, "idio*": 0.99, "moron": 0.99, "stupid": 0.99}
    assert (toxicity.TokenWeights(restorer, lexicon).of(pa.array([text]))[0] > 0) == toxic


def test_tokens_not_looked_at_have_no_terms(restorer):
    lexicon = {"idiot": 0.99, "idio*": 0.99, "moron": 0.99, "on": 0.99, "глуп": 0.99}
    weights = toxicity.TokenWeights(restorer, lexicon)
    tokens = ["".join(letters) for n in (1, 2, 3, 4) for letters in itertools.product("imo1-.!г", repeat=n)] + ["idiots", "iddiot", "more", "x-idiot", "stupid", ""]
    look = weights.openings.worth_a_look(pa.array(tokens))
    assert not any(weights[token] or weights.openings[token] for token, looked in zip(tokens, look) if not looked)
    assert not look[tokens.index("stupid")]


def test_letters_of_all_documents_are_known(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, "слово")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, label int"))
    assert model.restorer.count("pl") == model.restorer.count("сл") == 1


@pytest.mark.parametrize("size", [1, 10])
def test_equal_shares_give_the_same_lexicon(spark, restorer, size):
    texts = [(f"w{i} moron", 1) for i in range(100 * size)] + [(f"w{i} moron", 0) for i in range(5 * size)] + [("fine", 0)] * (730 * size)
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, label int"), restorer)
    assert "moron" in lexicon and "fine" not in lexicon


def odd(spark):
    rows = [(1, None), (2, ""), (3, "x" * 200_000), (4, "\U0001f389 é"), (5, "plain words"), (5, "plain words")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("x", F.lit(1)).withColumn("label", F.lit("a"))


@pytest.mark.parametrize("score", [quality.quality_scores, toxicity.toxicity_scores])
@pytest.mark.parametrize("known", [[], [(5, 1)], [(1, 0), (2, 1), (5, None)]])
def test_odd_rows(spark, score, known):
    labels = spark.createDataFrame(known, "doc_id long, label int")
    rows = score(odd(spark), labels).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert score(odd(spark).limit(0), labels).count() == 0


def test_workers_keep_one_model_only(restorer):
    for _ in range(3):
        toxicity.ToxicityModel(restorer, {"idiot": 0.95}, 0.01).score(["you idiot"])
    gc.collect()
    kept = [found for found in gc.get_objects() if isinstance(found, toxicity.TokenWeights) and found.lexicon == {"idiot": 0.95}]
    assert len(kept) == 1

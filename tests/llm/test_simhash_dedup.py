"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tradewind.llm import simhash_dedup
from tradewind.llm.fingerprints import simhash


def plain_simhash(text: str, k: int) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(points: dict[int, int], bits: int) -> dict[int, int]:
    """Node -> smallest node reachable over links of at most ``bits`` differing bits."""
    root = {n: n for n in points}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(points)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if ((points[a] ^ points[b]) & (2**64 - 1)).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", "   ", "one", "One two", "a b c", "A b\tc d\ne f g h", "é É x y z w", "a a a a a a"])
def test_fingerprint_of_small_texts(text):
    assert simhash(text, 3) & (2**64 - 1) == plain_simhash(text, 3)


def test_shingle_hash_is_sparks(spark):
    row = spark.sql("select xxhash64('a b c') h").first()
    assert simhash("A b c", 3) == row.h


@pytest.mark.parametrize("bits", [1, 2, 3])
@pytest.mark.parametrize("crowd", [3, 64])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, bits, crowd):
    monkeypatch.setattr(simhash_dedup, "PAIRED_GROUP", crowd)
    rng = random.Random(bits)
    fps = set()
    for _ in range(12):  # chains of near fingerprints around a few centres, and lone ones
        fp = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 12])):
            fps.add(fp)
            for _ in range(rng.choice([1, 2, 3, 4])):
                fp ^= 1 << rng.randrange(64)
    signed = [f - 2**64 if f >> 63 else f for f in fps]
    nodes = dict(enumerate(signed))
    df = spark.createDataFrame([(n, f) for n, f in nodes.items()], "node long, fp long")
    roots = {r.node: r.root for r in simhash_dedup.component_roots(simhash_dedup.fingerprint_links(df, bits)).collect()}
    assert {n: roots.get(n, n) for n in nodes} == brute_components(nodes, bits)


def test_groups_of_odd_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base.replace("word7 ", "other ")), (1, None), (2, ""), (4, "  \n"), (8, "alone here now"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash")).withColumn("node", F.lit(1))
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    expected = brute_components({i: plain_simhash(t or "", 3) for i, t in rows if i}, 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == expected
    assert expected[5] == 3 and expected[4] == expected[2] == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.near_duplicate_groups(docs).count() == 0

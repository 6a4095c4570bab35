import random
import string

import pytest
import xxhash

from pyspark.sql import functions as F

from candlestack.llm import simhash
from candlestack.llm.components import components
from tests.llm.rows import odd_documents, prose, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    w = words((text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps):
    """Smallest index reachable over pairs within two bits, by comparing all pairs."""
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(fps))]


def test_fingerprints_and_groups_equal_brute_force(spark):
    texts = [prose(400, 1)] * 3 + [prose(400, 1) + " tail", prose(400, 1) + " other", "", None, "A b C", "a B c", prose(9, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(simhash.near_duplicates(docs).collect())
    fps = [fingerprint(t) for t in texts]
    assert [int(r["fingerprint"], 16) for r in rows] == fps
    assert [r["component_id"] for r in rows] == groups(fps)


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_links_give_the_groups_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(3)
    fps = {rng.getrandbits(64) for _ in range(40)}
    for f in list(fps)[:12]:
        for _ in range(25):
            for b in rng.sample(range(64), rng.choice([1, 2, 3])):
                f ^= 1 << b
            fps.add(f)
    signed = sorted(f - (1 << 64) if f >> 63 else f for f in fps)
    table = spark.createDataFrame([(f,) for f in signed], "fp long")
    roots = {r["node"]: r["root"] for r in components(simhash.near_links(table)).collect()}
    want = groups([f % (1 << 64) for f in signed])
    assert [roots.get(f, f) for f in signed] == [signed[i] for i in want]


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert set(roots.values()) == {0, 500} and len(roots) == 103


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    rows = {r["doc_id"] for r in simhash.near_duplicates(docs).where("doc_id <=> component_id").collect()}
    kept = simhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(kept.distinct().collect(), key=str)
    found = [r["doc_id"] for r in kept.collect()]
    assert set(found) == rows and len(found) == len(simhash.near_duplicates(docs).select("component_id").distinct().collect())


def test_empty_table(spark):
    assert simhash.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from candlestack.llm import components
    written, keep = [], components.T.saved
    monkeypatch.setattr(components.T, "saved", lambda df, label: written.append(label) or keep(df, label))
    links = spark.range(1000).select((1001 - F.col("id")).alias("a"), (1000 - F.col("id")).alias("b"))
    roots = components.components(links.union(spark.range(1).selectExpr("5000L", "6000L"))).collect()
    assert {r["node"]: r["root"] for r in roots} == {n: 1 for n in range(1, 1002)} | {5000: 5000, 6000: 5000}
    assert written.count("roots") <= 2 * 20

import hashlib

import pytest
from pyspark.sql import functions as F

from candlestack.llm import fingerprints
from tests.llm.rows import odd_documents, prose, words


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_documents_are_compared_with_edited_and_next(spark):
    texts = ["", None, "one two", "ab", *[prose(5 + 7 * i % 600, i) for i in range(120)], prose(600, 3), prose(600, 3) + " x"]
    docs = spark.createDataFrame([(3 * i - 9, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        t, following, r = t or "", texts[(i + 1) % len(texts)] or "", rows[3 * i - 9]
        part = len(t) // 4
        edited = t[:len(t) - part] + following[:part]
        assert r["n_chars"] == len(t) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(jaccard(t, edited), abs=0.2)
        assert r["near_next"] == pytest.approx(jaccard(t, following), abs=0.2)
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (shingles(t) == shingles(edited))


def test_sketches_merge_and_estimate(spark):
    whole = prose(4000, 8)
    cut = whole.split(" ")
    a, b = " ".join(cut[:2004]), " ".join(cut[2000:])
    row = spark.createDataFrame([(whole, a, b)], "w string, a string, b string").select(
        *[fingerprints.sketch(F.col(c)).alias(c) for c in "wab"]).select(
        (fingerprints.merge(F.col("a"), F.col("b")) == F.col("w")).alias("same"),
        fingerprints.distinct_shingles(F.col("w")).alias("n"),
        fingerprints.containment(F.col("a"), F.col("w")).alias("inside")).first()
    assert row["same"] and row["n"] == pytest.approx(len(shingles(whole)), rel=0.3)
    assert row["inside"] == pytest.approx(1, abs=0.2)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert fingerprints.compare_with_next(docs).count() == docs.count()
    assert fingerprints.compare_with_next(docs.limit(1)).count() == 1
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_every_document_with_a_large_id_has_a_next(spark):
    ids = sorted((i * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63) for i in range(1, 1001))
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, value string")
    found = {r["doc_id"]: r["next"] for r in fingerprints.with_next(docs, "doc_id", "value", "next").collect()}
    assert found == {i: str(n) for i, n in zip(ids, ids[1:] + ids[:1])}

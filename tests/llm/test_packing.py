from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlestack.llm import packing


def padding(lengths, counts, ends):
    return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=8), st.integers(1, 4))
def test_boundaries_are_optimal(histogram, buckets):
    lengths, counts = sorted(histogram), [histogram[k] for k in sorted(histogram)]
    ends = packing.boundaries(np.array(lengths), np.array(counts), buckets)
    best = min(padding(lengths, counts, (*some, lengths[-1])) for some in combinations(lengths[:-1], min(buckets, len(lengths)) - 1))
    assert len(ends) <= buckets and padding(lengths, counts, ends) == best


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 100)
    sizes = [0, None, 1, 64, 65, 1000, *range(1, 600)]
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)] + [(None, 7), (9, 6), (9, 6)], "doc_id long, size long")
    rows = packing.pack(docs, max_length=64, buckets=4, batch_tokens=640).collect()
    assert sum(r["length"] for r in rows) == sum(s or 0 for s in sizes) + 19
    batches = defaultdict(list)
    for r in rows:
        assert 0 <= r["length"] <= 64 and (r["batch"] is None) == (r["length"] == 0)
        if r["batch"]:
            assert r["length"] <= r["bucket_length"]
            batches[r["batch"]].append(r)
    for members in batches.values():
        assert len(members) * members[0]["bucket_length"] <= 640
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    assert packing.pack(docs.limit(0)).count() == 0


def test_copies_of_a_document_go_to_different_batches(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "100L as size", "explode(array(1, 2, 3)) as copy").drop("copy")
    batches = {}
    for r in packing.pack(docs, batch_tokens=1000).collect():
        batches.setdefault(r["doc_id"], set()).add(r["batch"])
    assert len(batches) == 300 and all(len(b) == 3 for b in batches.values())

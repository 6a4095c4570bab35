from collections import Counter, defaultdict

import pytest

from candlestack.llm import mixing
from tests.llm.rows import odd_documents, prose, words


def expected_targets(sizes, cycle=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    targets, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total, over = sum(weight[s] for s in free), 0.0
        for s in list(free):
            targets[s] += left * weight[s] / total
        for s in list(free):
            if targets[s] >= most * sizes[s]:
                over += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                free.discard(s)
        left = over
    return targets


@pytest.fixture(scope="module")
def many(spark):
    rows = [(i, prose(1 + i % 37, i), ["hot", "a", "b", None, "ü"][i % 5 if i % 3 else 0]) for i in range(1500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_meet_their_targets(many):
    rows = mixing.mix(many).collect()
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    targets = expected_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6


def test_reruns_and_row_order_do_not_matter(many):
    key = lambda r: (r["doc_id"], r["taken"])
    assert sorted(map(key, mixing.mix(many).collect())) == sorted(map(key, mixing.mix(many.repartition(3)).collect()))


def test_the_mix_repeats_rows(many):
    want = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.mix(many).collect() if r["taken"]}
    mixed = mixing.mixed(many)
    assert mixed.columns == many.columns and Counter(r["doc_id"] for r in mixed.collect()) == want


def test_repeated_rows_meet_the_target(spark):
    rows = [(7, "one text of five words", "a")] * 1000 + [(i, prose(9, i), "b") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mix = mixing.mix(docs).collect()
    copies = [r for r in mix if r["source"] == "a"]
    assert len(copies) == 1000 and abs(sum(r["taken"] for r in copies) - copies[0]["target"]) <= 2.5
    assert 0 < copies[0]["target"] % 5000 < 5000
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in mix) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert mixing.mixed(docs).where("doc_id = 7").count() == sum(r["taken"] for r in copies) // 5


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mixing.mix(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(words(r["text"])) for r in docs.collect())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.mixed(docs.limit(0)).count() == 0

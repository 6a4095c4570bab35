from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candlestack.llm import queries, sharding
from tests.llm.rows import odd_documents, prose


def by_shard(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    return slots


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 2000])
def test_every_row_has_one_place(spark, bucket_bytes):
    docs = odd_documents(spark)
    rows = spark.read.parquet(sharding.write_shards(docs, 3, bucket_bytes=bucket_bytes)).collect()
    names = docs.columns
    assert Counter(tuple(r[c] for c in names) for r in rows) == Counter(tuple(r) for r in docs.collect())
    for shard, slots in by_shard(rows).items():
        assert 0 <= shard < 3 and sorted(slots) == list(range(len(slots)))


def test_order_is_shuffled_and_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.createDataFrame([(i, prose(5, i)) for i in range(4000)], "doc_id long, text string")
    rows = spark.read.parquet(sharding.write_shards(docs, 4, bucket_bytes=20_000)).withColumn(
        "grown", sharding.shard_of(F.col("doc_id"), 5, sharding.SEED)).collect()
    assert all(r["grown"] in (r["shard"], 4) for r in rows)
    assert 600 < sum(r["grown"] == 4 for r in rows) < 1000
    for shard in range(4):
        order = [r["doc_id"] for r in sorted(rows, key=lambda r: r["slot"]) if r["shard"] == shard]
        assert 850 < len(order) < 1150
        rising = sum(a < b for a, b in zip(order, order[1:]))
        assert 0.4 < rising / len(order) < 0.6


def test_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert spark.read.schema(docs.schema).parquet(sharding.write_shards(docs, 3)).count() == 0


def test_places_depend_on_the_seed_alone(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(cast(id as string), 9) as text")

    def places(rows, seed):
        written = sharding.write_shards(rows, 3, seed=seed, bucket_bytes=1000)
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in spark.read.parquet(written).collect()}

    first = places(docs, 1)
    assert first == places(docs.repartition(7).sortWithinPartitions(F.desc("doc_id")), 1) != places(docs, 2)
    order = sorted(first, key=first.get)
    assert order != sorted(order)


def test_report_of_an_empty_table(spark, tmp_path):
    odd_documents(spark).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.shard_documents(spark, str(tmp_path))
    assert found.collect() == [] and found.columns[:2] == ["doc_id", "size"]

"""The jobs over whole tables, against plain Python on the same rows."""

import hashlib
import zlib
from collections import defaultdict

from candlestack.llm import queries, secrets


def test_secret_counts_and_digest(spark, data_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = queries.secret_spans(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = secrets.base_spans(texts[r["doc_id"]])
        joined = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(r["spans"].split(","))


def test_sharded_documents(spark, data_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows, slots = queries.shard_documents(spark, f"{data_dir}/sf0.01").collect(), defaultdict(list)
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text)) and r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())

"""Lengths are tokens.  All texts here are made up."""

from candlestack.llm import queries
from tests.llm.test_pipeline import byte_vocabulary


def test_a_long_text_without_spaces_is_not_one_word(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", byte_vocabulary(tmp_path))
    docs = spark.createDataFrame([(1, "漢" * 4000), (2, "ab"), (3, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.length_buckets(spark, str(tmp_path)).collect()
    assert {i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in (1, 2, 3)} == {1: 12000, 2: 2, 3: 0}
    assert max(r["length"] for r in rows) <= 2048

"""The packed result carries the texts.  All texts and credentials here are made up."""

import base64
from collections import defaultdict

import corpus_pipeline
from tests.llm.rows import prose


def byte_vocabulary(folder):
    """A vocabulary in which every byte is a token."""
    (folder / "byte_bpe_50k.tiktoken").write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    return str(folder)


def test_redaction_takes_effect_in_the_packed_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", byte_vocabulary(tmp_path))
    key = "Zk4vQ81mTx0LrW92bnHs"
    texts = [prose(900, 1) + f' password = "{key}" ' + prose(900, 2), "short one", None, f"token: {key}"]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    clean = corpus_pipeline.secret_scans(spark, docs, "")
    rows = corpus_pipeline.packed_batches(spark, clean, "").collect()
    joined = defaultdict(str)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["part"])):
        assert r["length"] == len((r["text"] or "").encode()) <= 2048 and (r["batch"] is None) == (r["length"] == 0)
        joined[r["doc_id"]] += r["text"] or ""
    assert joined == {r["doc_id"]: r["text"] or "" for r in clean.collect()}
    assert "[secret]" in joined[0] and not any(key in t for t in joined.values())


def test_texts_without_spaces_are_cut_by_their_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", byte_vocabulary(tmp_path))
    texts = ["漢字" * 5000, "QUJD" * 3000, "a \n\n b" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.packed_batches(spark, docs, "").collect()
    for i, t in enumerate(texts):
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["part"])
        assert "".join(r["text"] for r in parts) == t and sum(r["length"] for r in parts) == len(t.encode())
        assert all(0 < r["length"] <= 2048 for r in parts)

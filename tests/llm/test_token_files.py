import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from candlestack.llm import queries, token_files
from candlestack.session import fresh_folder
from tests.llm import rows


def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]


ODD_WORDS = ["<|endoftext|>", "a<|endoftext|>b", "it's DON'T we'LL", "x1y22 3.14", "H̱ello İx", "éÁ", "a b c",
             "\x1c\x1d a\x00b", "½ ² Ⅷ", "ǅ ß İ Σας", "--==##", "a|b", "https://x.org/?q=1&r='2'", "日本語 テスト", "🙂👍🏽", "end </w> w>"]


@pytest.mark.parametrize("vocabulary", vocabularies())
def test_ids_are_those_of_whole_texts(vocabulary):
    texts = [*rows.odd_texts(), *ODD_WORDS, "\n\t ".join(ODD_WORDS), "".join(ODD_WORDS)]
    with open(vocabulary, encoding="utf-8") as f:
        ids, sizes = token_files.Encoder(f.read()).encode(pa.array(texts))
    whole = [Tokenizer.from_file(vocabulary).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


@pytest.mark.parametrize("width", [1, 3, 16, 17, 32])
def test_blocks_give_any_run_of_ids(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 2 * token_files.BLOCK_IDS + 77, dtype=np.uint64).astype(np.uint32)
    out = io.BytesIO()
    writer = token_files.Writer(out, width)
    for part in np.array_split(ids, 5):
        writer.add(part)
    writer.finish(pa.table({"doc_id": [7], "n_tokens": [len(ids)]}))
    assert len(out.getvalue()) < len(ids) * width / 8 + 1000
    reader = token_files.Reader(pa.BufferReader(out.getvalue()))
    for start, end in [(0, len(ids)), (5, 5), (3, 4), (65530, 65540), (70000, len(ids)), (len(ids) - 1, len(ids))]:
        assert (reader.ids(start, end) == ids[start:end]).all()


def test_round_trip_of_odd_documents(spark):
    docs, path = rows.odd_documents(spark), fresh_folder(spark, "ids")
    token_files.write(docs, token_files.default_vocabulary(), path)
    tokenizer, found = Tokenizer.from_file(token_files.default_vocabulary()), token_files.read(spark, path).collect()
    expected = sorted((r["doc_id"] is not None, r["doc_id"] or 0, [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1])
                      for r in docs.collect())
    found.sort(key=lambda r: r["start"])
    got = [(r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(got) == expected and [g[:2] for g in got] == [e[:2] for e in expected]
    assert [r["start"] for r in found] == [sum(len(g[2]) for g in got[:i]) for i in range(len(got))]


def test_no_documents(spark):
    path = fresh_folder(spark, "ids")
    token_files.write(rows.odd_documents(spark).limit(0), token_files.default_vocabulary(), path)
    assert token_files.read(spark, path).collect() == []


def test_whole_table(spark, data_dir):
    tokenizer, start = Tokenizer.from_file(token_files.default_vocabulary()), 0
    found = {r["doc_id"]: r for r in queries.token_id_files(spark, f"{data_dir}/sf0.001").collect()}
    for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found.pop(r["doc_id"])) == (r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found

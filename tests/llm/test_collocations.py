import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from candlestack.llm import collocations, queries
from tests.llm import rows

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(docs, least=10, top=2000):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(
                tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total, found = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        covered = Counter()
        for p, c in frequent.items():
            for inner in ((p[:2], p[1:]) if len(p) == 3 else ()):
                covered[inner] = max(covered[inner], c)
        for p, a in frequent.items():
            if 100 * covered[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, total, -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_whole_table_against_counting_every_phrase(spark, data_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "lang").collect()]
    found = sorted(tuple(r) for r in queries.phrase_collocations(spark, f"{data_dir}/sf0.01").collect())
    assert found == expected(docs) and found


def test_odd_documents(spark):
    docs = rows.odd_documents(spark)
    plain = [(r["text"], r["lang"]) for r in docs.collect()]
    found = collocations.best(collocations.phrase_counts(docs), 50)
    assert sorted(tuple(r) for r in found.collect()) == expected(plain, top=50)
    assert collocations.best(collocations.phrase_counts(docs.limit(0))).collect() == []


@given(st.lists(st.sampled_from(["a", "B", "b", ".", " ", "\t", "\n", "é"]), max_size=60), st.integers(1, 7))
def test_phrases_across_chunks(letters, words_at_a_time):
    import pyarrow as pa
    text, kept = "".join(letters), collocations.CHUNK_WORDS
    collocations.CHUNK_WORDS = words_at_a_time
    try:
        found = Counter()
        for _, lines, counts in collocations.routed(*collocations.pieces(pa.array([text, None, text])), 3):
            phrases, words = collocations.numbered(pa.array([lines]))
            words = [w.decode() for w in words.to_pylist()]
            for phrase, n in zip(phrases.tolist(), counts.tolist(), strict=True):
                found[tuple(words[w] for w in phrase if w >= 0)] += n
    finally:
        collocations.CHUNK_WORDS = kept
    pieces = [re.findall(r"[^ \t]+", p) for p in re.split(r"[.\n]", text.translate(LOWER))]
    assert found == Counter(tuple(p[i:i + n]) for p in 2 * pieces for n in (1, 2, 3) for i in range(len(p) - n + 1))


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-1, 3), st.integers(-1, 2), st.integers(1, 6)), min_size=1), st.integers(1, 20))
def test_quicksort_counts_equal_rows(found, least):
    table, sums = np.array(found), Counter()
    for *phrase, n in found:
        sums[tuple(phrase)] += n
    phrases, counts = collocations.frequent(table[:, :3], table[:, 3], least)
    assert {tuple(p): n for p, n in zip(phrases.tolist(), counts.tolist())} == {p: n for p, n in sums.items() if n >= least}

import os

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlestack.llm import tokens
from tests.llm.rows import odd_documents, prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary in TOKENIZER_DIR")

texts = st.text(alphabet=st.sampled_from("ab'slve 1\n\t .,é漢"), max_size=400)


@pytest.fixture(scope="module")
def counts():
    with open(VOCABULARY, "rb") as f:
        return tokens.PieceCounts(f.read())


@settings(max_examples=400, deadline=None)
@given(texts, st.lists(st.tuples(st.integers(0, 400), st.integers(0, 60), texts.map(lambda t: t[:30])), max_size=4))
def test_edited_trees_count_like_a_new_encoding(text, edits):
    counts = tokens._counts(tokens._ranks(VOCABULARY))
    tree = tokens.Tree.build(text, counts)
    for start, length, new in edits:
        start = min(start, len(text))
        text, _ = tree.edit(text, start, min(start + length, len(text)), new, counts)
        assert tree.tokens == len(counts._encoding.encode_ordinary(text))
        assert tree.nodes[1, 0] == len(text)


def test_only_the_edited_region_is_encoded(counts):
    text = prose(20_000, 4)
    tree = tokens.Tree.build(text, counts)
    edited, encoded = tree.edit(text, 50_000, 50_010, "new words", counts)
    assert encoded < 2_000 and tree.tokens == len(counts._encoding.encode_ordinary(edited))


def test_odd_rows(spark, counts):
    docs = odd_documents(spark)
    counted = tokens.count_tokens(docs, VOCABULARY)
    for r in counted.collect():
        assert r["n_tokens"] == len(counts._encoding.encode_ordinary(r["text"] or ""))
    edits = counted.withColumns({"edit_start": F.lit(2), "edit_end": F.when(F.col("doc_id") != 3, 9), "edit_text": F.lit("é x")})
    for r in tokens.recount(edits, VOCABULARY).collect():
        assert r["edited_tokens"] == len(counts._encoding.encode_ordinary(r["text"] or ""))
    assert tokens.recount(edits.limit(0), VOCABULARY).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["word", " ", "\n", "  ", "a", "'s", "9", "漢字", "!?", "x" * 30, "\t"]), max_size=80), st.integers(4, 40))
def test_parts_are_counted_as_they_stand(counts, some, most):
    text = "".join(some)
    parts = tokens.cut(text, counts, most)
    assert "".join(part for part, _ in parts) == text
    for part, n in parts:
        assert 0 < n <= most and n == sum(counts[p] for p in regex.findall(tokens.PATTERN, part))


@settings(deadline=None, max_examples=500)
@given(st.text(alphabet=st.one_of(st.characters(max_codepoint=0x260), st.sampled_from("  \n\n'strev\xa0²"))))
def test_pre_tokens_follow_the_pattern(text):
    assert tokens.pre_tokens(text) == regex.findall(tokens.PATTERN, text)

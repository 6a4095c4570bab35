import itertools
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from candlestack.llm import filter_audit, queries
from tests.llm import rows


def fails(doc_id, text, ids_by_text):
    words = rows.words(text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
             "E": doc_id is not None and min(ids_by_text[text]) < doc_id}
    return {f for f, failed in found.items() if failed}


def expected(docs, labels):
    """Every order run over the documents, one filter after the other."""
    ids_by_text = {}
    for doc_id, text, _ in docs:
        ids_by_text.setdefault(text or "", []).extend([] if doc_id is None else [doc_id])
    parts = {}
    for doc_id, text, lang in docs:
        parts.setdefault(lang or "", []).append((fails(doc_id, text or "", ids_by_text), *labels.get(doc_id, (0, 0))))
    out = set()
    for part, all_of in parts.items():
        found, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = all_of
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                found.append((f, ("".join(order), step, len(left), len(gone), sum(f in d[0] for d in all_of) - len(gone),
                                  sum(d[0] == {f} for d in all_of), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))))
        out |= {(part, *row, shapley[f]) for f, row in found}
    return out


def test_whole_table_against_running_every_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [tuple(r) for r in queries.filter_interactions(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs, labels)


def test_odd_documents(spark):
    docs = rows.odd_documents(spark)
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, None), (6, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_audit.audit(filter_audit.judge(docs, labels)).collect()}
    assert found == expected([(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()], {5: (1, 0), 6: (None, 1)})


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.judge(rows.odd_documents(spark).limit(0), labels)).collect() == []


@given(st.lists(st.sets(st.integers(0, 60)), min_size=4, max_size=4))
def test_union_sizes(sets):
    *filters, group = [np.array(sorted(s), np.int64) for s in sets]
    for mask, (n, inside) in enumerate(filter_audit.union_sizes(filters, [group]).T):
        joined = set().union(*[s for k, s in enumerate(sets[:3]) if mask >> k & 1])
        assert (n, inside) == (len(joined), len(joined & sets[3]))

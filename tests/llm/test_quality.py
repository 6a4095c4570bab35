import re
from collections import Counter

from candlestack.llm import quality
from tests.llm.rows import odd_documents, words


def expected(text):
    w, t = words(text), text or ""
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(8)}
    lines = [x for x in t.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(spark):
    docs = odd_documents(spark)
    rows = quality.judge(docs).select("text", "quality.*", "base_failed", "kept").collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, chars, symbols, dup, repeat = expected(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            n, chars, symbols, dup, repeat), (r["text"] or "")[:60]
        assert r["base_failed"] == (n < 20 or 100 * repeat > 30 * n)
        assert not (r["base_failed"] and r["kept"])


def test_prose_is_kept_and_symbols_are_not(spark):
    prose = "The river runs under the old stone bridge and the moon is bright over the hill with a house to the east side."
    docs = spark.createDataFrame([(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, "zx kq vv " * 9)],
                                 "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()} == {1: True, 2: False, 3: False}


def test_languages_without_listed_stop_words_are_kept(spark):
    texts = {
        "ru": "Старый каменный мост стоит над тихой рекой, и вечером дети идут домой через него, а рыбаки ещё долго сидят на берегу и ждут.",
        "el": "Το παλιό πέτρινο γεφύρι στέκει πάνω από το ήσυχο ποτάμι και τα παιδιά γυρίζουν το βράδυ στο σπίτι τους μαζί με τον παππού.",
        "ar": "يقف الجسر الحجري القديم فوق النهر الهادئ وفي المساء يعود الأطفال إلى بيوتهم مع جدهم بينما يجلس الصيادون على الضفة وينتظرون السمك طويلا",
        "hi": "पुराना पत्थर का पुल शांत नदी के ऊपर खड़ा है और शाम को बच्चे अपने दादा के साथ घर लौटते हैं जबकि मछुआरे किनारे पर बैठे रहते हैं",
        "pl": "Stary kamienny most stoi nad cichą rzeką, wieczorem dzieci wracają przez niego do domu, rybacy zaś jeszcze długo siedzą nad brzegiem czekając cierpliwie."}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items()] + [("en", "zx kq vv " * 3 + "ab cd ef gh ij kl mn op qr st uv wx")],
                                 "lang string, text string")
    assert {r["lang"]: r["kept"] for r in quality.judge(docs).collect()} == {**dict.fromkeys(texts, True), "en": False}
    unnamed = {r["text"]: r["kept"] for r in quality.judge(docs.select("text")).collect()}
    assert all(unnamed[texts[k]] for k in ("ru", "el", "ar", "hi"))


def test_labelled_documents_agree(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").selectExpr("doc_id", "quality = 1 as good")
    rows = quality.judge(docs).where("not base_failed").select("doc_id", "kept").join(labels, "doc_id").collect()
    assert sum(r["kept"] == r["good"] for r in rows) > 0.95 * len(rows)


def test_one_pass_without_python(spark):
    plan = quality.judge(odd_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_table(spark):
    assert quality.judge(odd_documents(spark).limit(0)).count() == 0

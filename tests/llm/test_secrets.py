"""All credentials here are made up by these tests."""

import random
import re
import string

from candlestack.llm import secrets
from tests.llm.rows import odd_documents, prose

rng = random.Random(9)


def made_up_key(n, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choice(alphabet) for _ in range(n - 1)) + "7"


def expected(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


TEXTS = ["", "token = password = abcdefghijkl123", "API_KEY:'x' toKen=\"" + "a1" * 9, "é🙂 secret : AKIA" + "Q7" * 9, "deadbeef" * 3,
         "AKIAAKIA" + "Z" * 12, "passwd=short passwd=" + "k" * 12, "ſecret=abcdefghijklmnop", "toKen=abcdefghijklmnop"]


def test_base_spans_equal_the_plain_patterns():
    for text in TEXTS + ["".join(rng.choice(["token", "=", " ", "AKIA", "0af", "Z9", ":", "secret", "x" * 12]) for _ in range(40)) for _ in range(300)]:
        assert secrets.base_spans(text) == expected(text), text


def test_candidates_are_whole_runs_with_a_digit():
    text = "ab1 " + "x" * 20 + " " + "x" * 15 + "1 1" + "y" * 15 + "é" + "9" * 16
    assert [text[a:b] for a, b in secrets.candidates(text)] == ["x" * 15 + "1", "1" + "y" * 15, "9" * 16]


def findings(n):
    """Windows of made-up keys with announcing words, and of long harmless runs."""
    out = []
    for i in range(n):
        bad = i % 2 == 0
        value = made_up_key(rng.randint(20, 40)) if bad else rng.choice(["page-", "section_", "img/"]) + prose(3, i).replace(" ", "-") + f"-{i:04d}"
        text = prose(6, i) + (rng.choice([' token = "', " password: "]) if bad else " see ") + value + " " + prose(4, i + 1)
        start = text.index(value)
        out.append((secrets.window(text, start, start + len(value)), bad))
    return out


def test_network_finds_secrets_it_has_not_seen():
    network = secrets.train(*map(list, zip(*findings(1200))))
    fresh = findings(400)
    said = network.scores([w for w, _ in fresh]) >= network.threshold
    found = sum(s for s, (_, bad) in zip(said, fresh) if bad) / 200
    false = sum(s for s, (_, bad) in zip(said, fresh) if not bad) / 200
    assert found >= 0.9 and false <= 0.05


def test_a_key_at_the_end_of_a_long_path_is_read():
    network = secrets.train(*map(list, zip(*findings(1200))))
    path = "/hooks/red-stone/river-under-the-bright-moon/old-green-house/section_far-hill/"
    harmless, long = path + "walks-with-1", path + made_up_key(36)
    scores = network.scores([secrets.window(f" see {x} now", 5, 5 + len(x)) for x in (harmless, long)])
    assert scores[1] > max(scores[0], network.scores([secrets.window(f" see {long[:40]} now", 5, 45)])[0])
    assert secrets.views("a" * 172)[-1] == "a" * 72 and len(secrets.views("a" * 172)) == 6


def test_threshold_keeps_its_promise_for_low_scores(spark):
    network = secrets.Network.fresh()
    network.scale = (0.0, -2.0)  # every score is 0.12
    windows = spark.createDataFrame(findings(100), "window string, label boolean")
    for some in (windows, windows.limit(3), windows.limit(0)):
        assert 0.11 < secrets.threshold(some, network) <= network.scores(["x" * 72])[0]


def test_too_few_findings_give_no_network():
    assert secrets.train(["x" * 72] * 12, [True] * 12) is None


def test_a_free_standing_key_is_found_in_a_table_without_labelled_findings(spark):
    key = made_up_key(32)
    texts = [f"{prose(9, 1)} {key} {prose(9, 2)}", f"{prose(9, 3)} river-under-the-old-bridge-2024 {prose(9, 4)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert clean == {0: texts[0].replace(key, "[secret]"), 1: texts[1]}


def test_scan_and_redact(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    for r in secrets.scan(docs).collect():
        text = (TEXTS + [""])[r["doc_id"]]
        assert [tuple(s) for s in r["spans"]] == expected(text or "")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert clean[9] is None and clean[0] == "" and clean[4] == "[secret]"
    assert clean[3] == "é🙂 [secret]"


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert secrets.scan(docs).count() == docs.count() and secrets.scan(docs.limit(0)).count() == 0
    assert sorted(map(str, secrets.redact(docs).collect())) == sorted(map(str, docs.collect()))


def test_free_standing_keys_are_found_beside_labelled_ones(spark):
    """Also where the table holds many of them, and slugs are left alone."""
    keys = [made_up_key(32) for _ in range(100)]
    texts = [f"{prose(9, i)} {k} {prose(9, i + 1)}" for i, k in enumerate(keys)]
    texts += [f'{prose(9, i)} token = "{made_up_key(32)}" {prose(9, i + 1)}' for i in range(500)]
    texts += [f"{prose(9, i)} {prose(5, i).replace(' ', '-')}-{i} {prose(9, i + 1)}" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.scan(docs).collect()}
    assert sum(kinds[i] == [3] for i in range(100)) >= 90
    assert sum(len(kinds[i]) for i in range(600, 1100)) <= 5


def test_the_rest_of_a_key_beside_a_pattern_is_judged(spark):
    key = made_up_key(36)
    docs = spark.createDataFrame([(1, f"see /hooks/deadbeefdeadbeef00/{key} now")], "doc_id long, text string")
    assert secrets.redact(docs).first()["text"].count("[secret]") == 2 and key not in secrets.redact(docs).first()["text"]


def test_parts_outside_base_spans():
    text = "9" + "x" * 20 + "deadbeef" * 2 + "-" + "y" * 9 + " token=" + "ab1" * 8
    spans = secrets.unjudged(text, secrets.base_spans(text))
    assert [(text[s:e], k) for s, k, e in spans] == [("9" + "x" * 20, 3), ("token=" + "ab1" * 8, secrets.EXAMPLE)]

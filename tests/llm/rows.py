"""Small document tables that the tests of the corpus operators share.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, quality int, kept int"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "red", "stone", "river", "under", "walks", "with", "bright", "moon",
                                "house", "green", "to", "far", "hill", "old", "is"]) for _ in range(n))


def odd_texts():
    """Null, empty, blank, very short, very long, repeated and non-ASCII texts."""
    base = prose(300, 1)
    return [None, "", " \n\t ", "one", "two words", base, base, base + " end", prose(200, 2), "é ß ñ 漢字 🙂 " * 12,
            prose(30_000, 3), "line one here\n" * 40, "\n".join([prose(12, 4), prose(12, 5), prose(12, 4)]),
            "a b c d e f g h " * 6, "X Y   Z"]


def odd_documents(spark):
    """Odd texts with null ids and sources, a repeated row, and extra columns whose names clash."""
    rows = [(i, t, "en", ["b", "a", None][i % 3], None, "x", 1, 2) for i, t in enumerate(odd_texts())]
    rows += [rows[5], (None, "no id here", None, None, None, None, None, None), (None, None, None, "a", 1, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    import re
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

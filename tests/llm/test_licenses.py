from candlestack.llm import licenses
from tests.llm.rows import odd_documents, prose


def names(rows):
    return {r["doc_id"]: {m["name"] for m in r["licenses"]} for r in rows}


def test_templates_are_found_inside_texts(spark):
    mit = licenses.TEMPLATES["MIT"]
    edited = mit.replace("free of charge", "free of any charge")
    texts = [prose(300, 1) + "\n" + mit + "\n" + prose(300, 2), prose(50, 1) + " " + edited.upper(),
             "x\nReleased under the  MIT License.", " ".join(mit.split()[:25]), prose(900, 3),
             "Licensed under CC BY-NC 4.0.", licenses.TEMPLATES["Apache-2.0"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = names(licenses.scan(docs).collect())
    assert found == {0: {"MIT"}, 1: {"MIT"}, 2: {"MIT notice"}, 3: set(), 4: set(), 5: {"CC-BY-NC-4.0 notice"},
                     6: {"Apache-2.0", "Apache-2.0 notice"}}


def test_versions_and_variants_are_told_apart(spark):
    whole = ["GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "MPL-2.0", "ISC", "Unlicense", "CC-BY-SA-4.0", "BSD-2-Clause", "BSD-3-Clause", "MIT"]
    notices = {"Licensed under the MIT License": "MIT", "This is released under the GNU General Public License, version 2.": "GPL-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
               "you can redistribute it and/or modify it under the terms of version 2.1": None,
               "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
               "The course was offered under MIT supervision": None, "provided under ISC rules": None,
               "SPDX-License-Identifier: MIT": "MIT", "released under the ISC license": "ISC",
               "distributed under the 3-clause BSD license": "BSD-3-Clause", "Licensed under GPLv3": "GPL-3.0", "released under the LGPL v2.1": "LGPL-2.1"}
    texts = [prose(30, 1) + "\n" + licenses.TEMPLATES[n] + "\n" + prose(30, 2) for n in whole] + [f"{prose(30, 3)}. {n} {prose(9, 4)}" for n in notices]
    found = names(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    for i, name in enumerate(whole):
        assert {n for n in found[i] if not n.endswith("notice")} == {name} and found[i] <= {name, f"{name} notice"}, (name, found[i])
    assert [found[len(whole) + i] for i in range(len(notices))] == [{f"{n} notice"} if n else set() for n in notices.values()]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert licenses.scan(docs).where("size(licenses) = 0").count() == docs.count()
    assert licenses.scan(docs.limit(0)).count() == 0


def test_bands_keep_their_promise():
    for similarity in (0.3, 0.5, 0.8):
        assert 1 - (1 - similarity) ** licenses.bands(similarity, 0.95) >= 0.95

"""License scans: MinHash bands over overlapping windows find templates, exact containment verifies them.

A template is cut into windows at every word, and so is a text.  Windows
that hold the same license words share a band key with high probability.  A
text that shares one with a template is compared with the whole template: it
carries the license if it has enough of the template's shingles.  Notices,
which only name a license, are found by their wordings.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import text as T

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles in a window.  A shorter template is looked up by single shingles, whose MinHash is the shingle itself.
WINDOW = 8
FOUND_AT_LEAST = 0.95

#: A long template is looked up by the keys of about so many of its windows.
LOOKUPS = 32

#: Whole license texts by their short identifiers, and passages that often stand without the rest.
TEMPLATES = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))} | {
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                      "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                      "the Software",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "AGPL-3.0": "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
                "prominently offer all users interacting with it remotely through a computer network (if your version supports "
                "such interaction) an opportunity to receive the Corresponding Source of your version",
}
#: Words that must stand in a text before it gets the name, where licenses or versions share most of their text.
MARKS = {
    "GPL-2.0": "Version 2, June 1991 Copyright", "GPL-3.0": "Version 3, 29 June 2007", "AGPL-3.0": "Version 3, 19 November 2007",
    "LGPL-2.0": "Version 2, June 1991 Copyright", "LGPL-2.1": "Version 2.1, February 1999",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
}


def _gnu(name: str, short: str) -> dict[str, str]:
    """Names of a GNU license with each version, and without one."""
    full = rf"(?:gnu )?(?:{name} licen[sc]e(?: {short})?|{short})"
    between = r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
    versions = {"2.0": "2(?: 0)?(?! ?[1-9])", "2.1": "2 1", "3.0": "3(?: 0)?"}
    return {f"{short.upper()}-{v}": rf"(?:version {n} of the {full}|{full}{between}{n})" for v, n in versions.items()} | {
        short.upper(): rf"{full}(?!{between}[0-9])"}


def _creative_commons() -> dict[str, str]:
    terms = {"BY": "(?:by|attribution)", "NC": "(?:nc|non ?commercial)", "SA": "(?:sa|share ?alike)", "ND": "(?:nd|no ?deriv[a-z]*)"}
    kinds = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    return {f"CC-{kind}-{v}": rf"(?:cc|creative commons) {' '.join(terms[t] for t in kind.split('-'))}(?: licen[sc]e)?(?: version| v)? "
                              + v.replace(".", " ") for kind in kinds for v in ("2.0", "2.5", "3.0", "4.0")}


_VERSION = "(?: version| v)? ?"
#: Short names that also mean other things need the word license, or the form of a license identifier.
_NAMED = [rf"(?:{name}) licen[sc]e|(?<=spdx license identifier )(?:{name})|(?:{name})(?= (?:or|and) [a-z0-9 ]{{2,30}} licen[sc]es?\b)"
          for name in ("mit|expat", "isc")]
#: How notices name a license, in small letters and digits with single spaces.
NAMES = {
    "Apache-2.0": f"apache(?: software)?(?: licen[sc]e)?{_VERSION}2(?: 0)?", "MIT": f"(?:{_NAMED[0]})", "ISC": f"(?:{_NAMED[1]})",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)", "BSD": "bsd(?! [0-9] clause)",
    "MPL-1.1": f"(?:mozilla public licen[sc]e|mpl){_VERSION}1 1", "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl){_VERSION}2(?: 0)?",
    "EPL-2.0": f"(?:eclipse public licen[sc]e|epl){_VERSION}2(?: 0)?", "BSL-1.0": "boost software licen[sc]e", "Zlib": "zlib",
    "Unlicense": "unlicen[sc]e", "CC0-1.0": "(?:cc0|creative commons zero|creative commons cc0)",
    **_gnu("general public", "gpl"), **_gnu("(?:lesser|library) general public", "lgpl"), **_gnu("affero general public", "agpl"),
    **_creative_commons(),
}
_LEAD = (r"\b(?:(?:licen[sc]ed|released|distributed|available|published|provided|offered|issued|covered|shared|redistributed|modify it)"
         r" under|subject to|spdx license identifier) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
         r"(?:(?:[a-z0-9]+ ){1,6}(?:or|and) (?:the )?)?")
NOTICES = {f"{name} notice": rf"{_LEAD}{wording}\b" for name, wording in NAMES.items()}


def bands(similarity: float, found: float) -> int:
    """Bands of one MinHash with which windows that are ``similarity`` alike meet with probability ``found``."""
    return math.ceil(math.log(1 - found) / math.log(1 - similarity))


#: Two windows that share the fraction SIMILARITY of their shingles have this Jaccard similarity.
BANDS = bands(SIMILARITY / (2 - SIMILARITY), FOUND_AT_LEAST)
MASKS = [(i * 0x9E3779B97F4A7C15) % (1 << 63) for i in range(1, BANDS + 1)]


def plain(text: Column) -> Column:
    """The letters and digits of a text in small letters, with single spaces for all else."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")


def license_shingles(bare: Column) -> Column:
    """Shingle hashes of a plain text."""
    return T.let(T.words(bare), lambda w: T.window_hashes(w, SHINGLE_WORDS))


def band_keys(shingles: Column) -> Column:
    """The MinHash of every full window under every mask; its bits say nothing of the shingles' order."""
    def least(size: int, a: Column) -> Column:
        if size == 1:
            return a
        return T.let(least(size // 2, a), lambda m: F.zip_with(
            m, F.slice(m, size // 2 + 1, F.size(m)), lambda x, y: F.least(x, y)))

    full = F.greatest(F.size(shingles) - (WINDOW - 1), F.lit(0))
    return F.concat(*[F.slice(T.let(F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(mask))), lambda a: least(WINDOW, a)),
                              F.lit(1), full) for mask in MASKS])


def _shingles(spark: SparkSession, texts: dict[str, str]) -> dict[str, tuple[list[int], list[int]]]:
    """Distinct shingles and lookup keys of every text; few by design."""
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("s", license_shingles(plain(F.col("text"))))
    step = F.greatest(F.floor(F.size("s") / LOOKUPS), F.lit(1))
    keys = F.when(F.size("s") < WINDOW, F.col("s")).otherwise(F.filter(band_keys(F.col("s")), lambda k, i: i % step == 0))
    return {r[0]: (r[1], r[2]) for r in rows.select("name", F.array_distinct("s"), F.array_distinct(keys)).sort("name").collect()}


def _numbers(values) -> Column:
    """A constant array, folded from one text so that thousands of values stay one expression."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _quoted(text: str, name: str) -> list[str]:
    """Notices of other licenses in a license's own text."""
    bare = re.sub(r"[\W_]+", " ", text.lower())
    return [n for n, wording in NOTICES.items() if n != f"{name} notice" and re.search(wording, bare)]


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, text: str = "text") -> DataFrame:
    """``doc_id`` and ``licenses``: the names of the licenses a text carries, each with the share of shingles found.

    Where one template's text is mostly part of another's, as with versions and
    variants, only the better match counts, unless the text also has what the
    other lacks.  A notice has the share 1.  A null or empty text carries none.
    One pass over the texts, no shuffle.
    """
    spark = docs.sparkSession
    known = _shingles(spark, templates)
    marks = {n: s for n, (s, _) in _shingles(spark, {n: m for n, m in MARKS.items() if n in templates} or {"": ""}).items()}
    short = sorted({k for shingles, keys in known.values() if len(shingles) < WINDOW for k in keys})
    long = sorted({k for shingles, keys in known.values() if len(shingles) >= WINDOW for k in keys})
    sets = {n: set(shingles) for n, (shingles, _) in known.items()}

    def hit(s: Column) -> Column:
        return F.exists(s, lambda k: k.isin(short)) | F.exists(band_keys(s), lambda k: k.isin(long))

    def has(values, share: float) -> Column:
        return F.size(F.array_intersect(F.col("_s"), _numbers(values))) >= share * len(values)

    match = "struct<name:string,share:double,n:int>"
    found = []
    for name, (shingles, _) in known.items():
        n = F.size(F.array_intersect(F.col("_s"), _numbers(shingles)))
        carried = n >= SIMILARITY * len(shingles)
        if name in marks:
            carried = carried & has(marks[name], 1)
        found.append(F.when(carried, F.struct(F.lit(name).alias("name"), (n / len(shingles)).alias("share"), n.alias("n"))))

    def best(all_found: Column) -> Column:
        def beaten(m: Column) -> Column:
            worse = F.lit(False)
            for name, own in sets.items():
                for other, theirs in sets.items():
                    if name != other and len(own & theirs) >= SIMILARITY * len(own):
                        better = F.exists(all_found, lambda o: (o["name"] == other) & (
                            (o["n"] > m["n"]) | ((o["n"] == m["n"]) & (o["share"] > m["share"]))))
                        rest = own - theirs
                        lacking = ~has(sorted(rest), SIMILARITY) if rest else F.lit(True)
                        worse = worse | ((m["name"] == name) & better & lacking)
            return worse
        return F.filter(all_found, lambda m: ~beaten(m))

    named = F.array_compact(F.array(*[F.when(F.col("_p").rlike(wording), F.struct(
        F.lit(n).alias("name"), F.lit(1.0).alias("share"), F.lit(0).alias("n"))) for n, wording in NOTICES.items()]))
    quoted = {n: q for n, t in templates.items() if (q := _quoted(t, n))}

    def outside(carried: Column) -> Column:
        """Notices but for those that a carried license text has itself."""
        inside = F.lit(False)
        return F.filter(F.col("_named"), lambda m: ~F.exists(carried, lambda c: _any(
            [(c["name"] == n) & m["name"].isin(q) for n, q in quoted.items()], inside)))

    none = F.array().cast(f"array<{match}>")
    rows = docs.select("doc_id", plain(F.col(text)).alias("_p")).withColumn("_s", license_shingles(F.col("_p")))
    rows = rows.select("doc_id", "_s", F.when(F.col("_p").rlike(r"\b(?:under|subject to|spdx) "), named).otherwise(none).alias("_named"))
    rows = rows.withColumn("_carried", F.when(hit(F.col("_s")), T.let(F.array_compact(F.array(*found)), best)).otherwise(none))
    every = F.array_sort(F.concat(F.col("_carried"), outside(F.col("_carried"))))
    return rows.select("doc_id", F.transform(every, lambda m: F.struct(m["name"].alias("name"), m["share"].alias("share"))).alias("licenses"))


def _any(conditions: list[Column], start: Column) -> Column:
    for c in conditions:
        start = start | c
    return start

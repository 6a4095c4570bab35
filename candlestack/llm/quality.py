"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the text, so a scan applies all
rules in one pass without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm import text as T

WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from has have he in is it its not of on or that the they this to was were "
    "which will with you "
    "au aux avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui sa se sur un une vous "
    "als auch auf aus bei das dem den der die ein eine er es für im ist mit nicht sich sie sind und von werden wie zu zum "
    "al como con del el ella ha las lo los más no para pero por si sin son su sus una y"
).split()
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``measure`` lies within ``least`` and ``most``, or is null because it says nothing of the text."""

    measure: str
    least: float | None = None
    most: float | None = None


#: The default threshold table.  Ratios are per word or per line.
RULES = (
    Rule("mean_word_chars", least=2, most=14),
    Rule("symbols_per_word", most=0.1),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_ratio", least=0.05),
    Rule("duplicate_line_ratio", most=0.3),
)


def _repeat_words(words: Column) -> Column:
    """Words lying in a window of eight words found twice or more in the text.

    Texts without a repeated window stop after a hash-set comparison.  In the
    others the windows are sorted by hash, repeated ones are those equal to a
    neighbour, and each covers the words up to the next repeated window.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(
                F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b)

    def repeated(sorted_windows: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            return ((F.get(sorted_windows, i + 1)["h"].eqNullSafe(w["h"]))
                    | ((i > 0) & F.get(sorted_windows, F.greatest(i - 1, F.lit(0)))["h"].eqNullSafe(w["h"])))
        return F.sort_array(F.transform(F.filter(sorted_windows, same), lambda w: w["i"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            T.let(T.let(placed, repeated), covered))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(T.let(T.window_hashes(words, WINDOW), count))


def _without_stop_words(docs: DataFrame, raw: Column, word_chars: Column) -> Column:
    """Whether a text is in a language whose stop words are not listed.

    A column ``lang`` says so by its language code.  Without a code, or with a
    wrong one, a text is still known by letters that are mostly not Latin.
    """
    # Such letters take two bytes or more, so most texts are settled without a search.
    other_letters = ((2 * (F.octet_length(raw) - F.length(raw)) > word_chars)
                     & (2 * F.regexp_count(raw, F.lit(r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsCommon}\p{IsInherited}]]")) > word_chars))
    if dict(docs.dtypes).get("lang") != "string":
        return other_letters
    code = F.lower(F.regexp_extract(F.coalesce("lang", F.lit("")), "^[A-Za-z]{2,3}(?![A-Za-z])", 0))
    return ~code.isin("", "und", *STOP_WORD_LANGUAGES) | other_letters


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the base counts and the ratios the rules refer to in a struct ``quality``.

    ``stop_word_ratio`` is null for a text in a language whose stop words are not listed.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda x: F.btrim(x, F.lit(T.SPACES)) != "")
    w, distinct_lines = F.col("_q_words"), F.size(F.array_distinct("_q_lines"))
    # Plain columns, not a struct: the optimizer would copy the parts of a struct into every use.
    split = docs.withColumns({"_q_words": T.words(F.col(text)), "_q_lines": lines})
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(raw, F.lit(r"[#*$%&|<>]")),
        "n_marks": F.regexp_count(raw, F.lit(r"[!?^~{}\[\]\\=]")),
        "n_lines": F.size("_q_lines"),
        "n_dup_lines": F.size("_q_lines") - distinct_lines,
        "n_repeat_words": _repeat_words(w),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(F.rtrim(x, F.lit(".,;:!?"))).isin(STOP_WORDS))),
    }
    counted = split.withColumns({f"_q_{k}": v.cast("long") for k, v in counts.items()}).drop("_q_words", "_q_lines")
    q = {k: F.col(f"_q_{k}") for k in counts}
    n_words, n_lines = F.greatest(q["n_words"], F.lit(1)), F.greatest(q["n_lines"], F.lit(1))
    ratios = {"mean_word_chars": q["word_chars"] / n_words, "symbols_per_word": q["n_symbols"] / n_words,
              "marks_per_word": q["n_marks"] / n_words, "stop_word_ratio": F.when(
                  ~_without_stop_words(docs, raw, q["word_chars"]), q["n_stop_words"] / n_words),
              "duplicate_line_ratio": q["n_dup_lines"] / n_lines}
    return counted.withColumn("quality", F.struct(*[v.alias(k) for k, v in (q | ratios).items()])).drop(
        *[f"_q_{k}" for k in counts])


def base_failed(quality: Column) -> Column:
    """Too few words, or over 30% of the words in repeated windows."""
    return (quality["n_words"] < 20) | (100 * quality["n_repeat_words"] > 30 * quality["n_words"])


def verdict(quality: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a text passes the base conditions and every rule of the table."""
    passed = ~base_failed(quality)
    for rule in rules:
        value = quality[rule.measure]
        if rule.least is not None:
            passed = passed & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            passed = passed & F.coalesce(value <= rule.most, F.lit(True))
    return passed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """One row per document with ``quality`` (all measures), ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike, other columns pass through, and an empty table gives an empty one.
    Columns named ``quality``, ``base_failed`` or ``kept`` are replaced.
    """
    q = F.col("quality")
    return measures(docs, text).withColumn("base_failed", base_failed(q)).withColumn("kept", verdict(q, rules))

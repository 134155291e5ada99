"""Rules that judge a document by its own counts and by how far it strays from its language.

Everything here is built from DataFrame functions, so the work stays inside Spark's own code.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederflow.llm.common import SPACES, WORD, let, stored, whole_text

#: Very common words of each language that has a word profile, as many for each.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}
N_WORDS = 8


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def few(w: Column, twice: Column) -> Column:
        return covered(F.filter(F.transform(w, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull()))

    def many(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: covered(F.array_sort(F.transform(
            F.filter(p, lambda x, j: (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"])), lambda x: x["i"]))))

    def repeated(w: Column) -> Column:
        # Looking each window up among those found twice is quick for the few of ordinary texts only.
        twice = let(F.sort_array(w), lambda s: F.array_distinct(F.filter(s, lambda h, i: h == F.get(s, i + 1))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            let(twice, lambda t: F.when(F.size(t) <= 200, few(w, t)).otherwise(many(w))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, repeated)).cast("long")


#: What ``text_counts`` counts, in its order.
COUNTS = ("n_words", "n_repeat_words", "word_chars", "n_symbols", "n_dup_lines")


def text_counts(text: Column) -> Column:
    """The plain counts as one array: words, those in repeated wording, their characters, symbols, and
    lines that repeat an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    trimmed = F.regexp_replace(text, rf"^{SPACES}|{SPACES}\z", "")
    words = F.when(text.rlike(WORD), F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))
    return F.concat(
        let(words, lambda w: F.array(F.size(w).cast("long"), repeated_window_words(w))),
        F.array(F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
                (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")))


def _shares(text: Column, lang: Column) -> tuple[Column, Column]:
    """Shares of character classes (small letters and spaces, capitals, digits, the rest), and of the
    language's common words and everything else. Both are arrays that sum to 1."""
    others = F.regexp_replace(text, r"[\p{Ll}\x20]+", "")
    no_capitals = F.regexp_replace(others, r"\p{Lu}+", "")
    left = [F.length(text), F.length(others), F.length(no_capitals), F.length(F.regexp_replace(no_capitals, r"\p{Nd}+", "")), F.lit(0)]
    classes = F.array(*((a - b) / F.greatest(left[0], F.lit(1)) for a, b in zip(left, left[1:])))

    # Two spaces between words, so that each word has its own on either side.
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", F.lower(text))
    spaced = F.concat(F.lit(" "), F.replace(plain, F.lit(" "), F.lit("  ")), F.lit(" "))

    def times(t: Column, word: Column) -> Column:
        return (F.octet_length(t) - F.octet_length(F.replace(t, word, F.lit("")))) / F.octet_length(word)

    def common(t: Column) -> Column:
        words = [reduce(lambda c, kv: c.when(lang == kv[0], F.lit(f" {kv[1][k]} ")), COMMON_WORDS.items(), F.when(F.lit(False), "")) for k in range(N_WORDS)]
        return F.array(times(t, F.lit("  ")) + 1, *(F.coalesce(times(t, w), F.lit(0.0)) for w in words))

    counted = let(spaced, common)
    found = let(counted, lambda c: F.transform(F.slice(c, 2, N_WORDS), lambda x: x / c[0]))
    return classes, let(found, lambda s: F.concat(s, F.array(1 - F.aggregate(s, F.lit(0.0), lambda a, x: a + x))))


def jensen_shannon(p: Column, q: Column, bins: int) -> Column:
    """Jensen-Shannon distance of two distributions over the same bins, from 0 (equal) to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = reduce(add, (part(p[i], q[i]) + part(q[i], p[i]) for i in range(bins)))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _measures(docs: DataFrame) -> dict[str, Column]:
    text = whole_text()
    profile = F.when(F.trim("lang") != "", F.col("lang"))
    classes, common = _shares(text, profile)
    return {"__profile": profile, "__c": classes, "__w": common}


def _references(shares: DataFrame) -> DataFrame:
    """The mean shares of each language over all its documents that have a text."""
    filled = F.col("__c")[0] + F.col("__c")[1] + F.col("__c")[2] + F.col("__c")[3] > 0
    return shares.where(F.col("__profile").isNotNull() & filled).groupBy(F.col("__profile").alias("__of")).agg(
        F.array(*(F.avg(F.col("__c")[i]) for i in range(4))).alias("__ref_c"),
        F.array(*(F.avg(F.col("__w")[i]) for i in range(N_WORDS + 1))).alias("__ref_w"))


def _judged(measured: DataFrame, references: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
            max_class_distance: float = 0.25, max_word_distance: float = 0.32, min_profile_words: int = 100) -> DataFrame:
    """``measured`` with ``__quality``: counts, distances from the language, and the verdict."""
    class_distance = F.coalesce(jensen_shannon(F.col("__c"), F.col("__ref_c"), 4), F.lit(0.0))
    word_distance = F.when(F.col("__profile").isin(*COMMON_WORDS), F.coalesce(
        jensen_shannon(F.col("__w"), F.col("__ref_w"), N_WORDS + 1), F.lit(0.0))).otherwise(0.0)
    joined = measured.join(references, F.col("__profile") == F.col("__of"), "left").withColumn(
        "__distances", F.array(class_distance, word_distance))
    counts = {k: F.col("__counts")[i] for i, k in enumerate(COUNTS)}
    distances = {k: F.col("__distances")[i] for i, k in enumerate(("class_distance", "word_distance"))}
    failed = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])
    strays = (counts["n_words"] >= min_profile_words) & (
        (distances["class_distance"] > max_class_distance) | (distances["word_distance"] > max_word_distance))
    return joined.withColumn("__quality", F.struct(*(c.alias(k) for k, c in (counts | distances).items()),
                                                   failed.alias("base_failed"), (~failed & ~strays).alias("kept")))


def quality_verdicts(docs: DataFrame, **limits) -> DataFrame:
    """``doc_id``, counts, distances and verdict for each row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` % of them in
    repeated three-word windows. ``kept``: it did not fail, and neither distance from the language's
    mean shares is above its limit; texts of fewer than ``min_profile_words`` words are too short
    for the distances to mean anything and are not held against them.

    Each language has its own mean shares of character classes; those of ``COMMON_WORDS`` are compared
    by their common words as well. A text whose language is missing or blank has distances of 0. A
    missing text counts as empty and fails. Repeated rows are each judged. An empty table gives an
    empty result. Other columns are ignored.
    """
    measured = stored(docs.select("doc_id", *(c.alias(k) for k, c in (_measures(docs) | {"__counts": text_counts(whole_text())}).items())), "quality")
    return _judged(measured, stored(_references(measured), "references"), **limits).select("doc_id", "__quality.*")


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; see ``quality_verdicts``."""
    measured = stored(docs.withColumns(_measures(docs) | {"__counts": text_counts(whole_text())}), "quality")
    return _judged(measured, stored(_references(measured), "references"), **limits).where("__quality.kept").select(docs.columns)

"""Quality rules: does a document's mix of characters and common words look like its language?

Each document gets two histograms: the share of its characters in each
character class, and the share of its words that are each common word of its
language.  Both are compared with the average document of that language by
Jensen-Shannon distance.  Simple counts of symbols and repetition go with them.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SPACE_RUN, stored, whole_texts

#: The most common words of each language, by its code.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im".split(),
    "en": "the of and to in a is that for it was on are as with".split(),
    "es": "de la que el en y a los se del las un por con no".split(),
    "fr": "de la le et les des en un du une que est pour qui dans".split(),
}
#: Characters in use for markup and noise rather than prose.
SYMBOLS = r"[#*$%&|<>]+"
#: Classes that are taken out of a text one after the other; what is left is the last class.
CHARACTER_CLASSES = {"lower": r"[a-z]+", "space": SPACE_RUN, "upper": r"[A-Z]+", "digit": r"[0-9]+",
                     "mark": r"[!-/:-@\[-`{-~]+"}


def _starts_of_repeats(windows: str) -> Column:
    """Positions, in order, of three-word windows found twice or more; ``windows`` are sorted by hash."""

    def same(x, other):
        return F.coalesce(x["hash"] == F.get(F.col(windows), other)["hash"], F.lit(False))

    return F.sort_array(F.transform(
        F.filter(windows, lambda x, k: same(x, k + 1) | same(x, k - 1)), lambda x: x["at"]))


def _words_covered(starts: str) -> Column:
    """How many words the three-word windows at the given positions cover."""
    steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(F.col(starts), k + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def text_features(docs: DataFrame) -> DataFrame:
    """Per document its counts and its histograms ``characters`` and ``common``.

    ``characters`` is missing for an empty text; ``common`` is missing for a
    text without words or in a language without a list of common words.
    """
    lists = F.map_from_arrays(F.array(*map(F.lit, COMMON_WORDS)),
                              F.array(*(F.array(*map(F.lit, words)) for words in COMMON_WORDS.values())))
    rows = whole_texts(docs, "lang").withColumns({
        "words": F.filter(F.split("text", SPACE_RUN), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "list": F.try_element_at(lists, F.col("lang")),
        "rest_0": F.col("text"),
    })
    for number, pattern in enumerate(CHARACTER_CLASSES.values()):
        rows = rows.withColumn(f"rest_{number + 1}", F.regexp_replace(f"rest_{number}", pattern, ""))
    left = [F.length(f"rest_{number}") for number in range(len(CHARACTER_CLASSES) + 1)]
    shares = [(a - b) / left[0] for a, b in zip(left, left[1:])] + [left[-1] / left[0]]
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.col("words")[i + 1], F.col("words")[i + 2]).alias("hash"), i.alias("at")))
    rows = rows.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        (left[0] - left[1] + left[2]).cast("long").alias("word_chars"),
        (left[1] - F.length(F.regexp_replace("rest_1", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(left[0] > 0, F.array(*shares)).alias("characters"),
        F.when(F.col("list").isNotNull(), F.filter(
            F.transform("words", lambda w: F.array_position(F.col("list"), F.lower(w))), lambda p: p > 0)).alias("found"),
        F.sort_array(windows).alias("windows"))
    rows = rows.withColumn("starts", _starts_of_repeats("windows"))
    size = max(map(len, COMMON_WORDS.values()))

    def share(number: int) -> Column:
        return F.size(F.filter("found", lambda position: position == number)) / F.col("n_words")

    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _words_covered("starts").alias("n_repeat_words"), "characters",
        F.when((F.col("n_words") > 0) & F.col("found").isNotNull(),
               F.array(*map(share, range(1, size + 1)), 1 - F.size("found") / F.col("n_words"))).alias("common"))


def distance(one: str, other: str) -> Column:
    """Jensen-Shannon distance of two histograms that each sum to one: 0 when equal, 1 when disjoint."""

    def part(p, m):
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    terms = F.zip_with(one, other, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / 2))


def language_references(features: DataFrame, min_words: int = 50) -> DataFrame:
    """The average histograms of each language, and of all texts for a missing one, over documents of ``min_words`` or more.

    A language without a word list has no average of common words.
    """
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": max(map(len, COMMON_WORDS.values())) + 1}
    averages = features.where(F.col("n_words") >= min_words).rollup("lang").agg(F.grouping_id().alias("all_texts"), *(
        F.array(*(F.avg(F.col(name)[k]) for k in range(size))).alias(f"{name}_reference") for name, size in sizes.items()))
    return averages.where(F.col("lang").isNotNull() | (F.col("all_texts") == 1)).select(
        F.col("lang").alias("reference_lang"), *(f"{name}_reference" for name in sizes))


def judge(docs: DataFrame, max_character_distance: float = 0.2, max_word_distance: float = 0.25,
          short_word_distance: float = 0.3) -> DataFrame:
    """Every document with its counts, its distances from its language, and whether it is ``kept``.

    A text fails outright (``base_failed``) below 50 words or when more than
    half of its words lie in repeated three-word windows.  Otherwise it is kept
    unless a distance is over its limit.  Few words fit their language's shares
    less closely, so the limit for words widens from ``max_word_distance`` at 100
    words to ``short_word_distance`` at 50.  Texts in a language without a word
    list are compared by their characters alone, and those of a missing language
    with the characters of all texts.  A missing text has no words.
    """
    features = stored(text_features(docs), "quality")
    # Stored, so that Spark knows the size and broadcasts the few rows that there mostly are.
    references = stored(language_references(features), "quality")
    compared = features.join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left").withColumns({
        "character_distance": distance("characters", "characters_reference"),
        "word_distance": distance("common", "common_reference"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    shortness = F.greatest(F.lit(0.0), (100 - F.col("n_words")) / 50)
    word_limit = max_word_distance + (short_word_distance - max_word_distance) * shortness
    far = (F.col("character_distance") > max_character_distance) | (F.col("word_distance") > word_limit)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance", "word_distance")

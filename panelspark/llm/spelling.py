"""Spelling variants among the words of a corpus, joined by asymmetric chunks.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Cut a word
into two disjoint chunks: a single edit leaves one of them whole, moved by one place at most. So the
shorter word of a pair contributes its chunks, the longer one its positional grams of the same
lengths, and equal grams within that shift are candidates. The chunk that holds the edit is cut in the same way
once more, so a key covers about three quarters of a word and long shared beginnings such as
"inter" bring few words together. Candidates are verified in the join itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.graph import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF in a text, with A-Z as a-z and no other change."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-z\u00c0-\u00ff]+"), 0)


def word_counts(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times or more in all texts: (word, n)."""
    # explode() would first filter by the array's size, which makes Spark compute the array twice
    words = texts.select(F.explode_outer("words").alias("word")).where(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _keys(word: Column, cut: Column, longer: int, moved: int) -> list[Column]:
    """What stands around each quarter of a word, hashed: a pair whose edit lies in that quarter agrees on it.

    The quarters are those of the pair's shorter word, ``cut`` letters long; the other word has ``longer``
    letters more (0 or 1). Behind the edited quarter, the word is read ``moved`` places further on.
    """
    half = F.floor(cut / 2).cast("int")
    ends = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((cut - half) / 2).cast("int"), cut]
    return [
        F.xxhash64(F.lit(4 * longer + i), cut, F.substring(word, F.lit(1), ends[i]), F.substring(word, ends[i + 1] + (1 + moved), cut))
        for i in range(4)
    ]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of the distinct values of ``word`` that differ by exactly one letter, each pair in both directions: (word, near)."""
    word, length = F.col("word"), F.char_length("word")
    chunks = words.select(word.alias("a"), F.explode(F.array(*_keys(word, length, 0, 0), *_keys(word, length, 1, 0))).alias("key"))
    grams = words.select(word.alias("b"), F.explode(F.array(*_keys(word, length, 0, 0), *_keys(word, length - 1, 1, 1))).alias("key"))
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))  # words of equal length meet twice
    # eight keys a word are far more than the size of the words suggests, so neither side is sent to every task
    pairs = chunks.hint("merge").join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def spelling_variants(texts: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """Every frequent word of the texts with the spelling it is probably a variant of.

    ``texts`` has the words of each text in the array ``words``, as ``letter_runs`` finds them.
    ``form`` is the near word that occurs most often (ties: the smallest in code-point order), if it occurs at
    least ``min_ratio`` times as often as the word; else NULL. ``root`` follows forms to the last one and is the
    word itself if it has none. ``n`` counts occurrences, ``n_near`` near words, ``form_n`` those of the form.
    Repeated rows count each time; NULL and empty arrays and NULL words add nothing, and no text gives no rows.
    Other columns are ignored.
    """
    words = stored(word_counts(texts, min_length, min_count), "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    known = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    frequent = -F.col("best.minus_n") >= min_ratio * F.col("n")
    found = stored(known.select("word", F.when(frequent, F.col("best.near")).alias("form"), "n", "n_near", F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "variants")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last: (word, root). Every round doubles the steps taken at once.

    Counts at least double from form to form, so few rounds suffice and no chain is a circle.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        forms = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return forms

"""Quality filtering by weak supervision: simple rules vote, and how far to trust each is learned without labels.

A rule finds a document good or bad, or abstains. Expectation-maximisation over the patterns of votes
estimates how often good and bad documents get each vote from each rule; the posterior probability
that a document is good then decides, so one doubtful rule alone removes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SPLIT = r"[ \t\n\x0B\f\r]+"

#: Rules as (name, measure, good up to, bad from); between the two they abstain. Measures are shares of words or letters.
RULES = (
    ("symbols", "n_symbols / n_words", 0.02, 0.2),
    ("dense_symbols", "n_symbols / word_chars", 0.02, 0.2),
    ("repeated_words", "n_repeat_words / n_words", 0.1, 0.35),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("capitals", "n_capitals / word_chars", 0.1, 0.3),
    ("exclamations", "n_exclamations / n_words", 0.1, 0.3),
    ("loose_signs", "n_signs / n_words", 0.05, 0.2),
)


def measured(docs: DataFrame) -> DataFrame:
    """Add the struct column ``text_measures`` with counts of each text's words, characters and repetitions.

    Words are ``[^\\x20\\x09-\\x0D]+``. n_repeat_words counts the words that lie in a window of three words
    found twice or more in the text; n_dup_lines the lines with a word that equal an earlier
    line. A NULL text counts as empty: all counts are 0. An existing column ``text_measures`` is replaced.
    """
    own = [c for c in docs.columns if c != "text_measures"]
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPLIT))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def count(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    step = docs.select(*own, F.struct(words.alias("words"), lines.alias("lines")).alias("_parts"), F.struct(count(r"[#*$%&|<>]").alias("symbols"), count(r"\p{Lu}").alias("capitals"), count("!").alias("exclamations")).alias("_signs"))
    words = F.col("_parts.words")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    signs = F.size(F.filter(words, lambda w: (F.length(w) == 1) & (F.upper(w) == F.lower(w)) & ~w.between("0", "9")))
    step = step.select(*own, "_parts", "_signs", hashes.alias("_hashes"), signs.alias("_loose"), _room(F.size(words)).alias("_room"))
    step = step.withColumn("_windows", F.sort_array(_windows(F.col("_hashes"), F.col("_room"))))
    step = step.withColumn("_repeated", _repeated(F.col("_windows"), F.col("_room")))
    long = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("_signs.symbols"),
        "n_dup_lines": F.size("_parts.lines") - F.size(F.array_distinct("_parts.lines")),
        "n_repeat_words": _covered(F.col("_repeated")),
        "n_lines": F.size("_parts.lines"),
        "n_capitals": F.col("_signs.capitals"),
        "n_exclamations": F.col("_signs.exclamations"),
        "n_signs": F.col("_loose"),
    }
    return step.select(*own, F.struct(*(c.cast("long").alias(k) for k, c in long.items())).alias("text_measures"))


def _room(n: Column) -> Column:
    """A power of two above n: the low bits in which a position fits."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(n + F.lit(2.0)))).cast("long")


def _windows(hashes: Column, room: Column) -> Column:
    """A number for each window of three words: its hash in the high bits, its position in the low ones."""
    places = F.sequence(F.lit(0), F.size(hashes) - 3)

    def value(i: Column) -> Column:
        return F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(-room).bitwiseOR(i.cast("long"))

    return F.when(F.size(hashes) >= 3, F.transform(places, value)).otherwise(F.array().cast("array<bigint>"))


def _repeated(windows: Column, room: Column) -> Column:
    """Ascending positions of the windows whose hash a neighbour in sorted order shares."""

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y).bitwiseAND(-room) == 0, F.lit(False))

    found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(room - 1)))


def _covered(positions: Column) -> Column:
    """How many words lie in the windows that begin at these positions."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(a: Column, p: Column) -> Column:
        return F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end"))

    return F.aggregate(positions, start, add, lambda a: a["n"])


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Whether a measured text is too short or mostly repetition, whatever the rules say."""
    q = F.col("text_measures")
    return (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeated_percent * q["n_words"])


def votes() -> list[Column]:
    """For each rule 1 (good), -1 (bad) or 0 (abstains, also where the measure doesn't exist)."""
    found = []
    for name, measure, good, bad in RULES:
        above, below = (F.col(f"text_measures.{x.strip()}") for x in measure.split("/"))
        share = F.when(below > 0, above / below)
        found.append(F.when(share <= good, 1).when(share >= bad, -1).otherwise(0).alias(name))
    return found


class VoteModel:
    """How often each rule calls good and bad documents good when it votes; ``good`` is the share of good documents."""

    def __init__(self, patterns: dict[tuple[int, ...], int], rounds: int = 100):
        """Fit to how many documents have each pattern of votes, of which there are at most 3 to the number of rules.

        It starts from the view that a document with a bad vote is bad. An abstention says nothing.
        Without documents all count as good.
        """
        total = sum(patterns.values())
        p_good = {p: 0.1 if -1 in p else 0.9 for p in patterns}
        self.good, self.rates = 1 - 1e-6, [(0.5, 0.5)] * len(RULES)
        for _ in range(rounds if total else 0):
            self.good = (sum(n * p_good[p] for p, n in patterns.items()) + 1) / (total + 2)
            self.rates = []
            for rule in range(len(RULES)):
                voted = [(p[rule] == 1, n, n * p_good[p]) for p, n in patterns.items() if p[rule]]
                in_good, in_bad = sum(g for _, _, g in voted), sum(n - g for _, n, g in voted)
                called, wrongly = sum(g for good, _, g in voted if good), sum(n - g for good, n, g in voted if good)
                self.rates.append(((called + 0.1) / (in_good + 0.2), (wrongly + 0.1) / (in_bad + 0.2)))
            p_good = {p: 1 / (1 + math.exp(-self.log_odds(p))) for p in patterns}

    def weight(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of being good."""
        a, b = self.rates[rule]
        return {1: math.log(a / b), -1: math.log((1 - a) / (1 - b)), 0: 0.0}[vote]

    def log_odds(self, pattern: tuple[int, ...]) -> float:
        return math.log(self.good / (1 - self.good)) + sum(self.weight(rule, vote) for rule, vote in enumerate(pattern))

    def posterior(self) -> Column:
        """The probability that a measured document is good."""
        odds = F.lit(self.log_odds(()))
        for rule, vote in enumerate(votes()):
            odds += F.when(vote == 1, self.weight(rule, 1)).when(vote == -1, self.weight(rule, -1)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured_docs: DataFrame) -> VoteModel:
    """Learn the rules' reliability from all documents that pass the base rule."""
    rows = measured_docs.where(~base_failed()).select(*votes())
    patterns = rows.groupBy(*rows.columns).count().collect()  # at most 3 to the number of rules
    return VoteModel({tuple(r[:-1]): r[-1] for r in patterns})


def kept(model: VoteModel, threshold: float = 0.5) -> Column:
    """The verdict on a measured document."""
    return ~base_failed() & (model.posterior() >= threshold)

"""Benchmark decontamination that also catches questions whose numbers, names or units were changed.

Texts become templates: numbers, units after numbers and names turn into typed placeholders. Windows of
template words are hash-joined with those of the benchmark. What stands in the placeholders must then
be consistent: the same value of the item always became the same value in the document. As capitals
tell names only in ordinary spelling, windows with names are also matched word for word in lower case.
Words added or left out shift what follows, so windows found at neighbouring starts count together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import bounded, stored

WINDOW = 8
#: Windows with fewer ordinary words than this say too little to match.
MIN_LITERALS = 4
MARKS = ".,;:!?\"'()[]"
#: Of a window's number, the lowest four bits count placeholders, the next four names taken as words.
PLACEHOLDERS, NAMES = 15, 240
NUMBER, UNIT, NAME = 0x101, 0x201, 0x301
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "days", "hours", "minutes", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent", "%", "$", "€")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items, word for word or with consistently changed values.

    One row for each document, item and place: doc_id, item_id, start (word of the document where the
    item begins or would begin, by most of its windows), share of the item's windows found there, and
    verbatim (no value changed). NULL or empty texts, and items without a window of eight words, match nothing. Documents
    that share a doc_id, or have none, count as one. Other columns are ignored.
    """
    items = stored(_with_template(benchmark.select("item_id", "text").distinct()), "benchmark")
    known = stored(_windows(items, "item_id"), "benchmark-windows")
    sizes = known.groupBy("item_id").agg(*_places_of("position"))
    sizes = sizes.select("item_id", F.col("in_template").alias("n_template"), F.col("in_any").alias("n_windows"))
    wanted = bounded(known.withColumnRenamed("position", "item_position"))
    docs = docs.select("doc_id", "text").where("text is not null")
    hits = _windows(_with_template(docs).drop("text"), "doc_id").drop("template").join(wanted, "window")
    places = _places(hits.withColumn("start", F.col("position") - F.col("item_position")), bounded(stored(sizes, "benchmark-sizes")))
    places = stored(places.withColumn("share", _share()).where(F.col("share") >= min_share).select("doc_id", "item_id", "start", "share", "runs"), "benchmark-places")

    found = bounded(places.select(F.col("doc_id").alias("_found")).distinct())
    holders = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")))
    there = _with_template(holders.select("doc_id", "text")).select(F.col("doc_id").alias("_id"), F.col("_words").alias("_there"), F.col("_template").alias("_there_template"))
    there = there.withColumn("_there_names", _whole_names("_there", "_there_template"))
    both = places.join(there, F.col("doc_id").eqNullSafe(F.col("_id"))).join(items, "item_id")

    def slots(run: Column) -> Column:
        """The placeholders in a run's windows: the item's value, the document's word and the whole name it belongs to."""
        covered = F.array_distinct(F.flatten(F.transform(run["positions"], lambda p: F.sequence(p, p + WINDOW - 1))))
        same = F.filter(covered, lambda i: (F.get("_template", i).bitwiseAND(F.lit(1)) == 1) & (F.get("_there_template", i + run["at"]) == F.get("_template", i)))
        return F.transform(same, lambda i: F.struct(F.lower(F.get("_words", i)).alias("value"), F.lower(F.get("_there", i + run["at"])).alias("became"), F.get("_there_names", i + run["at"]).alias("name")))

    def one(value: Column, field: str) -> Column:
        return F.size(F.array_distinct(F.transform(F.filter("_slots", lambda x: x["value"] == value), lambda x: x[field]))) == 1

    both = both.select("doc_id", "item_id", "start", "share", F.flatten(F.transform("runs", slots)).alias("_slots"))
    consistent = F.forall(F.array_distinct("_slots.value"), lambda v: one(v, "became") | one(v, "name"))
    verbatim = F.forall("_slots", lambda x: x["value"] == x["became"])
    return both.where(consistent).groupBy("doc_id", "item_id", "start").agg(F.max("share").alias("share"), F.max(verbatim).alias("verbatim"))


def _places(hits: DataFrame, sizes: DataFrame) -> DataFrame:
    """Gather windows found at neighbouring starts: a row for each place, with ``runs`` of windows that share a start.

    Starts are neighbours up to half an item apart, or a window. Where a window of the item is found at
    several of them, the start with most windows has it.
    """
    place = ["doc_id", "item_id", "place"]
    starts = hits.groupBy("doc_id", "item_id", "start").agg(F.collect_set(F.struct("item_position", "template")).alias("found")).join(sizes, "item_id")
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    far = F.col("start") - F.lag("start").over(in_order) > F.greatest(F.lit(WINDOW), F.col("n_windows") / 2)
    starts = starts.withColumn("far", F.coalesce(far.cast("int"), F.lit(0))).withColumn("place", F.sum("far").over(in_order))
    found = starts.select(*place, "n_template", "n_windows", "start", F.size("found").alias("n"), F.inline("found"))
    best = found.groupBy(*place, "n_template", "n_windows", "item_position").agg(F.max_by("start", F.struct("n", -F.col("start"))).alias("start"), F.max("template").alias("template"))
    runs = best.groupBy(*place, "n_template", "n_windows", "start").agg(F.collect_list("item_position").alias("positions"), F.count_if("template").alias("in_template"))
    size = F.size("positions")
    return runs.groupBy(*place, "n_template", "n_windows").agg(
        F.max_by("start", F.struct(size, -F.col("start"))).alias("start"),
        F.sum("in_template").alias("in_template"),
        F.sum(size).alias("in_any"),
        F.collect_list(F.struct(F.col("start").alias("at"), "positions")).alias("runs"),
    )


def _whole_names(words: str, template: str) -> Column:
    """For each word a hash of the name it belongs to, as names can have several words; other words stand alone."""

    def marked(w: Column, i: Column) -> Column:
        goes_on = (F.get(template, i) == NAME) & (F.get(template, i - 1) == NAME)
        return F.concat(F.when(goes_on, "\x01").otherwise("\x02"), F.translate(F.lower(w), "\x01\x02", ""))

    names = F.split(F.array_join(F.transform(words, marked), ""), "\x02")
    return F.flatten(F.transform(F.slice(names, 2, F.size(names)), lambda x: F.array_repeat(F.xxhash64(x), F.size(F.split(x, "\x01")))))


def _places_of(position: str) -> tuple[Column, Column]:
    """How many places of an item have windows with names as placeholders, and windows of either kind."""
    return F.count_distinct(F.when(F.col("template"), F.col(position))).alias("in_template"), F.count_distinct(position).alias("in_any")


def _share() -> Column:
    """The part of an item found: of its windows with names as placeholders or of all, whichever is more."""
    return F.greatest(F.try_divide("in_template", "n_template"), F.col("in_any") / F.col("n_windows"))


def _with_template(rows: DataFrame) -> DataFrame:
    """Add ``_words`` (outer punctuation stripped), ``_template`` and ``_plain``, each a number for each word.

    A word that begins with a digit, or a sign of money and a digit, is a number, a unit counts after a number, and a capitalised word
    within a sentence is a name: these placeholders are odd. Other words are even hashes, A-Z as a-z.
    In ``_plain`` names are hashes too, marked as names.
    """
    own = rows.columns
    raw = F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    rows = rows.select(*own, raw.alias("_raw")).select(*own, "_raw", F.transform("_raw", lambda w: F.btrim(w, F.lit(MARKS))).alias("_words"))

    def kind(w: Column, i: Column) -> Column:
        first, before = F.substring(w, 1, 1), F.get("_raw", i - 1)
        # signs of money before a number belong to it; most words are letters and cost two comparisons here
        after_sign = F.substring(w, 2, 1).between("0", "9")
        number = F.when(first <= "9", (first >= "0") | ((first == "$") & after_sign)).otherwise((first > "~") & first.isin("€", "£") & after_sign)
        unit = F.lower(w).isin(*UNITS) & F.substring(before, 1, 1).between("0", "9")
        name = (first != F.lower(first)) & (i > 0) & ~F.substring(before, -1, 1).isin(".", "!", "?", ":")
        literal = F.xxhash64(F.lower(w)).bitwiseAND(F.lit(~(PLACEHOLDERS | NAMES)))
        return F.when(number, NUMBER).when(unit, UNIT).otherwise(literal + F.when(name, 16).otherwise(0))

    rows = rows.select(*own, "_words", F.transform("_raw", lambda _, i: kind(F.get("_words", i), i)).alias("_plain"))
    return rows.withColumn("_template", F.transform("_plain", lambda h: F.when(h.bitwiseAND(F.lit(NAMES)) > 0, NAME).otherwise(h)))


def _windows(rows: DataFrame, *keys: str) -> DataFrame:
    """A row for each window that says enough: its position, its hash and whether its names are placeholders.

    Windows with names have a second row, in which the names are words like others.
    """
    kinds = ("_template", "_plain")
    step = rows.select(*keys, *kinds)
    width = 1

    def joined(a: Column, b: Column) -> Column:
        counts = F.lit(PLACEHOLDERS | NAMES)
        own = F.xxhash64(a.bitwiseAND(F.lit(~NAMES)), b.bitwiseAND(F.lit(~NAMES)))
        return own.bitwiseAND(F.lit(~(PLACEHOLDERS | NAMES))) + a.bitwiseAND(counts) + b.bitwiseAND(counts)

    while width < WINDOW:  # windows of twice the width, by joining each with the one that follows it
        rest = F.greatest(F.size("_plain") - width, F.lit(0))
        step = step.select(*keys, *(F.zip_with(F.slice(k, 1, rest), F.slice(k, width + 1, rest), joined).alias(k) for k in kinds))
        width *= 2

    def telling(kind: str) -> Column:
        def row(h: Column, i: Column) -> Column:
            enough = h.bitwiseAND(F.lit(PLACEHOLDERS)) <= WINDOW - MIN_LITERALS
            wanted = enough if kind == "_template" else enough & (h.bitwiseAND(F.lit(NAMES)) > 0)
            return F.when(wanted, F.struct(i.alias("position"), h.bitwiseAND(F.lit(~NAMES)).alias("window"), F.lit(kind == "_template").alias("template")))

        return F.filter(F.transform(kind, row), lambda x: x.isNotNull())

    return step.select(*keys, F.inline(F.concat(*map(telling, kinds))))

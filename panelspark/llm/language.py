"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound into one vector by
multiplying the first letter's vector with the second's, rotated once, and the third's, rotated
twice. Adding up a text's vectors gives its profile; a text belongs to the language whose profile has
the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.graph import bounded, in_small_batches, stored
from panelspark.llm.text_arrays import Texts, text_chunks

DIMENSIONS = 1024
#: Texts whose letter triples are counted in one matrix.
TEXTS_AT_ONCE = 256
UNKNOWN = "und"


@cache
def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def profiles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The profile of each text, one row each, and whether the text has a letter."""
    sums, lettered = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    letters = _letter_table()[np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    begins = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
    text = np.repeat(np.arange(len(texts)), np.diff(begins) + 2)
    letters = np.insert(letters, np.repeat(begins, 2)[1:-1], 0)  # a blank before and after each text
    lettered[text[letters > 0]] = True
    keep = (letters > 0) | (np.concatenate(([1], letters[:-1])) > 0) | (text != np.concatenate(([-1], text[:-1])))  # what lies between two words counts as one blank
    letters, text = letters[keep], text[keep]
    inside = text[2:] == text[:-2]
    if not inside.any():
        return sums, lettered
    alphabet, which = np.unique(letters, return_inverse=True)
    n = len(alphabet)
    triple = ((which[:-2] * n + which[1:-1]) * n + which[2:])[inside]
    text = text[2:][inside]
    vectors = np.stack([_letter_vector(int(c)) for c in alphabet])
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        a, b = np.searchsorted(text, (i, i + TEXTS_AT_ONCE))
        if a == b:
            continue
        if n**3 <= 1 << 22:  # few letters: number the triples without sorting
            found = np.flatnonzero(np.bincount(triple[a:b], minlength=n**3))
            number = np.zeros(n**3, np.int64)
            number[found] = np.arange(len(found))
            column = number[triple[a:b]]
        else:
            found, column = np.unique(triple[a:b], return_inverse=True)
        bound = vectors[found // n**2] * np.roll(vectors, 1, 1)[found // n % n] * np.roll(vectors, 2, 1)[found % n]
        rows = min(TEXTS_AT_ONCE, len(texts) - i)
        counts = np.bincount((text[a:b] - i) * len(found) + column, minlength=rows * len(found))
        sums[i : i + rows] = counts.reshape(rows, -1).astype(np.float32) @ bound.astype(np.float32)
    return sums, lettered


def learn_profiles(docs: DataFrame, texts_per_language: int = 2000) -> dict[str, np.ndarray]:
    """One profile for each value of ``lang``, from at most ``texts_per_language`` of its texts.

    Which texts are taken follows from a hash of their ids. Rows without text or lang teach nothing.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang is not null and text is not null")
    chosen = known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts_per_language)
    chosen = bounded(stored(chosen.select("doc_id", "lang").distinct(), "language-examples"))
    rows = known.select("doc_id", "text").join(chosen, "doc_id").select("lang", "text")
    parts = in_small_batches(rows).mapInArrow(_summed_profiles, "lang string, dimension int, value double")
    found: dict[str, np.ndarray] = {}
    for r in parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect():  # languages x dimensions
        found.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["dimension"]] = r["value"]
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(found.items())}


def identify_language(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the cosine with that language's profile between 0 and 1.

    A text that is NULL, empty or without letters gets ``und`` and 0, as does every text if no language
    was learned. Ties go to the first language by name. Columns of these names are replaced, all others kept.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return in_small_batches(docs).mapInArrow(partial(_predict, known=known, text_at=docs.columns.index("text")), schema)


def _units(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _summed_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            units = _units(profiles(texts)[0])
            langs = np.array(batch.column(0).slice(texts.first, len(texts)).to_pylist(), object)
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + units[langs == lang].sum(0, dtype=np.float64)
    for lang, v in total.items():
        columns = [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(v)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "dimension", "value"])


def _predict(batches: Iterator[pa.RecordBatch], known: dict[str, np.ndarray], text_at: int) -> Iterator[pa.RecordBatch]:
    names = np.array([*known, UNKNOWN], object)
    matrix = np.stack([*known.values(), np.zeros(DIMENSIONS)]).T
    for batch in batches:
        lang, score = [], []
        for texts in text_chunks(batch.column(text_at)):
            sums, lettered = profiles(texts)
            cosines = np.where(lettered[:, None], _units(sums) @ matrix, 0)
            best = np.where(lettered, cosines[:, : max(1, len(known))].argmax(1), len(names) - 1)
            lang += names[best].tolist()
            score.append(np.clip(cosines[np.arange(len(best)), best], 0, 1))
        columns = [*batch.columns, pa.array(lang, pa.string()), pa.array(np.concatenate(score) if score else [], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "lang_score"])

"""Ranked search for the documents that match each question best, exact, through ball trees of documents.

A document is a sparse vector: for each term, its weight times how much the document is about it. A question is
the set of its terms, so a document's score is an inner product. A tree holds the documents of a shard; no
document below a node scores more than the node's centre plus its radius times the question's norm.
Nodes are visited by that bound, highest first, until it falls below the last score kept. Scores are whole
numbers; bounds are rounded up, so that nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from heapq import heappop, heappush
from math import floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import in_small_batches, stored
from panelspark.llm.text_arrays import span_hashes, text_chunks, word_spans

#: Documents in a tree and in a leaf; a tree also ends at so many terms of its documents.
SHARD_DOCUMENTS, SHARD_TERMS, LEAF = 8_192, 2_000_000, 64
#: Terms of questions that are searched at a time; more questions take further passes over the documents.
TERMS_AT_ONCE = 20_000

#: Bytes between terms: all of ASCII but digits and letters.
SEPARATES = np.arange(256) < 0x80
SEPARATES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

MATCHES = "doc_id long, length long, terms array<int>, counts array<int>"


class BallTree:
    """Documents as sparse vectors: row i has the terms and whole values from ``begin[i]`` to ``begin[i + 1]``, one at least."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.n_terms, self.ids, self.sizes, self.terms, self.values = n_terms, ids, sizes, terms, values
        self.begin = np.cumsum(sizes) - sizes
        self.norms = np.add.reduceat(values.astype(float) ** 2, self.begin)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | tuple[np.ndarray, ...]] = []  # two nodes, or the documents of a leaf
        self._grow(np.arange(len(ids)))
        self.centre, self.radius = np.stack(self.centres, 1), np.array(self.radii)

    def _rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.begin[rows] - begin, sizes)
        return begin, self.terms[at], self.values[at]

    def _grow(self, rows: np.ndarray) -> int:
        begin, terms, values = self._rows(rows)
        norms = self.norms[rows]

        def away(point: np.ndarray) -> np.ndarray:
            """Squared distance of each row from a point."""
            return norms - 2 * np.add.reduceat(values * point[terms], begin) + point @ point

        def dense(i: int) -> np.ndarray:
            _, own, value = self._rows(rows[i : i + 1])
            return np.bincount(own, value, self.n_terms)

        node = len(self.below)
        centre = np.bincount(terms, values, self.n_terms) / len(rows)
        from_centre = away(centre)
        self.centres.append(centre)
        self.radii.append(sqrt(max(0.0, from_centre.max()) + 1e-9 * norms.max()))  # rounding errors stay far below that
        self.below.append((self.ids[rows], begin, terms, values))
        if len(rows) > LEAF:
            from_one = away(dense(int(from_centre.argmax())))
            nearer = np.argpartition(from_one - away(dense(int(from_one.argmax()))), len(rows) // 2)
            self.below[node] = (self._grow(rows[nearer[: len(rows) // 2]]), self._grow(rows[nearer[len(rows) // 2 :]]))
        return node

    def best(self, question: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k documents with the highest scores above 0; equal scores by ascending id."""
        bounds = self.centre[question].sum(0) + sqrt(len(question)) * self.radius
        bounds = bounds * (1 + 1e-9) + 1
        asked = np.zeros(self.n_terms, np.int64)
        asked[question] = 1
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, open_nodes = 1, [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heappop(open_nodes)
            if -bound < least:
                break
            below = self.below[node]
            if len(below) == 2:
                for child in below:
                    heappush(open_nodes, (-bounds[child], child))
                continue
            own, begin, terms, values = below
            score = np.add.reduceat(values * asked[terms], begin)
            enough = score >= least
            if enough.any():
                ids, scores = np.concatenate((ids, own[enough])), np.concatenate((scores, score[enough]))
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                least = max(1, scores[-1]) if len(scores) == k else 1
        return ids, scores


def best_documents(docs: DataFrame, questions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each question best: item_id, rank (from 1), doc_id and score, only above 0.

    Terms are runs of letters, digits and all characters beyond ASCII, A-Z as a-z. A term weighs more the fewer
    documents hold it, and counts for more in a short document; all in whole numbers. Texts without terms
    match nothing. Questions with one item_id are one question, NULL included; repeated documents are
    ranked each, those without an id last among equals. Other columns are ignored.
    """
    asked = in_small_batches(questions.select(F.col("item_id").cast("long"), "text")).mapInArrow(_question_terms, "item_id long, term long")
    asked = stored(asked.distinct(), "questions")
    parts = -(-asked.count() // TERMS_AT_ONCE)
    texts = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text"))
    empty = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    found = reduce(DataFrame.union, (_best_of_shards(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == i), k) for i in range(parts)), empty)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _best_of_shards(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best k documents of each shard for some questions."""
    own: dict[int | None, list[int]] = {}
    for r in asked.collect():  # about TERMS_AT_ONCE rows
        own.setdefault(r["item_id"], []).append(r["term"])
    vocabulary = np.unique(np.array([t for terms in own.values() for t in terms], np.int64).view(np.uint64))
    matches = stored(texts.mapInArrow(partial(_matches, vocabulary=vocabulary), MATCHES), "matches")
    n_docs, n_terms = matches.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term asked for
        weights[r["term"]] = floor(1000 * log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    terms = [np.searchsorted(vocabulary, np.array(t, np.int64).view(np.uint64)) for t in own.values()]
    search = partial(_search, items=list(own), questions=terms, weights=weights, n_docs=n_docs, n_terms=n_terms, k=k)
    return matches.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def _question_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            starts, lengths, text = word_spans(texts, SEPARATES)
            term = span_hashes(texts.data, starts, lengths, fold_case=True).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + texts.first)), pa.array(term)], ["item_id", "term"])


def _matches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text with a term: how many it has, and how often which terms of the vocabulary occur."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            starts, lengths, text = word_spans(texts, SEPARATES)
            term = span_hashes(texts.data, starts, lengths, fold_case=True)
            at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
            known = vocabulary[at] == term
            pair, count = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
            total = np.bincount(text, minlength=len(texts))
            offsets = np.searchsorted(pair, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int32))) for x in (pair % len(vocabulary), count)]
            rows = pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(total), *lists], ["doc_id", "length", "terms", "counts"])
            yield rows.filter(pa.array(total > 0))


def _search(batches: Iterator[pa.RecordBatch], items: list[int | None], questions: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """Gather the matches of a task into trees and put all questions to each."""
    for rows in _shards(batches):
        sizes = np.asarray(rows.column("terms").combine_chunks().value_lengths())
        terms, count = (np.asarray(rows.column(c).combine_chunks().flatten(), np.int64) for c in ("terms", "counts"))
        # Python's whole numbers: the product may pass 64 bits
        length = np.array([50 + 50 * n * n_docs // n_terms for n in rows.column("length").to_pylist()], np.int64)
        values = weights[terms] * (1_000_000_000 * count // (1000 * count + 20 * np.repeat(length, sizes)))
        nobody = np.iinfo(np.int64).max
        tree = BallTree(np.asarray(rows.column("doc_id").combine_chunks().fill_null(nobody)), sizes, terms, values, len(weights))
        for item, question in zip(items, questions, strict=True):
            ids, scores = tree.best(question, k)
            columns = [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == nobody), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n_rows, n_terms = [], 0, 0
    for batch in batches:
        held.append(batch)
        n_rows, n_terms = n_rows + len(batch), n_terms + len(batch.column(2).flatten())
        if n_rows >= SHARD_DOCUMENTS or n_terms >= SHARD_TERMS:
            yield pa.Table.from_batches(held)
            held, n_rows, n_terms = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(held)

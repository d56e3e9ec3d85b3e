"""Scoring of texts with a probabilistic suffix tree over words.

The tree holds what follows each context, a run of words. A context is extended to the left only while it is
frequent, so its length varies, and it stays only if its distribution diverges from that of its suffix, with
which it is smoothed. The frequent contexts are few by definition and go to every task. All others, whose
number grows with the corpus, hang below them: their words meet in shuffled buckets, where each context is
learned and applied at once. A word below one in a million is predicted as a rare word, then by its own count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.graph import in_small_batches, stored
from panelspark.llm.text_arrays import Texts, combined, mix, span_hashes, text_chunks, word_spans

#: Words and followers of frequent contexts are told apart from this share of all tokens on: at most a million.
TOLD_APART = 1e-6
#: Contexts from this share on are frequent, at most ten thousand of each length, and are extended up to LONGEST words.
FREQUENT, LONGEST = 1e-4, 3
#: A context stays if it predicts all that followed it this much better, in natural log units.
MIN_GAIN = 20.0
#: Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 20.0
#: A task's texts are scored in batches of at most so many texts and about so many words.
BATCH_TEXTS, BATCH_WORDS = 30_000, 3_000_000
#: A bucket of contexts is made for about so many tokens.
BUCKET_TOKENS = 4_000_000
#: The contexts of a bucket are learned in so many parts, one after another, to take less memory.
PARTS = 16

SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
SYMBOL_BITS = 20
#: Stand for the end (and start) of a text and for any rare word.
END, RARE = np.uint64(1), np.uint64(2)


@dataclass
class Level:
    """Frequent contexts of one length: ``cells`` are hashes of a context and what follows, ``rest`` scales all else."""

    contexts: np.ndarray  # ascending
    cells: np.ndarray  # ascending
    log_p: np.ndarray
    log_rest: np.ndarray


@dataclass
class Tree:
    """Symbols are 0 for an end, words from the most frequent on, and last the rare words."""

    words: np.ndarray  # ascending hashes
    symbols: np.ndarray  # of these words
    counts: np.ndarray  # by symbol, without the last
    log_root: np.ndarray  # by symbol
    log_rare: float  # log10 of the smoothed count of all rare words
    n_tokens: int
    n_distinct: int
    total: float
    levels: list[Level] = field(default_factory=list)


@dataclass
class Tokens:
    """Words and ends of some texts: hash, text and place in the text of each."""

    word: np.ndarray
    text: np.ndarray
    place: np.ndarray


def _tokens(texts: Texts) -> Tokens:
    starts, lengths, text = word_spans(texts)
    ends = np.searchsorted(text, np.arange(len(texts)), "right")
    word = np.insert(span_hashes(texts.data, starts, lengths, fold_case=True), ends, END)
    text = np.insert(text, ends, np.arange(len(texts)))
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return Tokens(word, text.astype(np.int32), place.astype(np.int32))


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would lie, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _walk(tree: Tree, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Follow each token's context down the frequent part of the tree.

    Returns symbols, log10 probabilities, and the tokens whose context leaves that part, with the
    context (their shortest one that is not in it) and its length.
    """
    at, known = _found(tree.words, tokens.word)
    rare = len(tree.log_root) - 1
    symbol = np.where(known, tree.symbols[at] if len(tree.words) else 0, np.where(tokens.word == END, 0, rare))
    follower = np.where(symbol == rare, RARE, tokens.word)
    log_p = tree.log_root[symbol]
    word = np.concatenate(([END], tokens.word))
    runs = word  # hashes of so many words that end at each place
    left, keys, lengths = [], [], []
    inside = np.arange(len(symbol))
    for length in range(1, LONGEST + 1):
        inside = inside[tokens.place[inside] >= length - 1]  # no context reaches beyond the start
        here = runs[inside]
        level = tree.levels[length - 1] if length <= len(tree.levels) else None
        at, frequent = _found(level.contexts, here) if level else (None, np.zeros(len(here), bool))
        left.append(inside[~frequent])
        keys.append(here[~frequent])
        lengths.append(np.full(len(left[-1]), length))
        if level is None:
            break
        inside, at = inside[frequent], at[frequent]
        cell, told = _found(level.cells, combined([here[frequent], follower[inside]]))
        log_p[inside] = np.where(told, level.log_p[cell] if len(level.cells) else 0, log_p[inside] + level.log_rest[at])
        runs = np.concatenate((runs[:1], combined([runs[:-1], word[1:]])))
    return symbol, log_p, np.concatenate(left), np.concatenate(keys), np.concatenate(lengths)


def learn(docs: DataFrame, frequent: float = FREQUENT) -> Tree:
    """Count words, then what follows the contexts of each length with a share of ``frequent`` or more.

    The rest of the tree is learned in ``score``. NULL and empty texts count as their ends.
    """
    texts = in_small_batches(docs.select("text"))
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    end = F.col("word") == int(END)
    n, distinct, n_texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(end, F.col("n"))), F.lit(0))).first()
    top = counts.where(~end & (F.col("n") >= TOLD_APART * n)).toArrow()
    words, seen = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.lexsort((words, -seen))
    words, seen = words[order], np.concatenate(([n_texts], seen[order]))
    total = n + 0.5 * (distinct + 1)
    mass = max(total - (seen + 0.5).sum(), 0.5)
    by_hash = np.argsort(words)
    log_root = np.log10(np.append(seen + 0.5, mass) / total)
    tree = Tree(words[by_hash], by_hash + 1, seen, log_root, float(np.log10(mass)), n, distinct, total)
    follower = np.concatenate(([END], words, [RARE]))
    often = seen >= frequent * n
    contexts, sizes = follower[:-1][often], seen[often]
    while len(contexts) and len(tree.levels) < LONGEST:
        order = np.argsort(contexts)
        contexts, sizes = contexts[order], sizes[order]
        shared = docs.sparkSession.sparkContext.broadcast((tree, contexts))
        cells = texts.mapInArrow(partial(_count_followers, shared=shared), "cell long, log_p float, n long")
        cells = cells.groupBy("cell").agg(F.max("log_p").alias("log_p"), F.sum("n").alias("n")).where(F.col("n") >= TOLD_APART * n).toArrow()
        cell, log_p, n_cell = (cells.column(c).to_numpy() for c in ("cell", "log_p", "n"))
        context, symbol = cell >> SYMBOL_BITS, cell & ((1 << SYMBOL_BITS) - 1)
        keys = combined([contexts[context], follower[symbol]])
        order = np.argsort(keys)
        tree.levels.append(Level(contexts, keys[order], *_grown(context, n_cell, log_p, sizes, order)))
        longer = (n_cell >= frequent * n) & (symbol > 0) & (symbol < len(follower) - 1)
        contexts, sizes = keys[longer], n_cell[longer]
    return tree


def _grown(context: np.ndarray, n: np.ndarray, log_p: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log10 probabilities of the cells, in ``order``, and the factor of each context for all that has no cell."""
    k = len(sizes)
    shorter = 10.0**log_p
    own = (n + SMOOTHING * shorter) / (sizes[context] + SMOOTHING)
    rest = np.maximum(1 - np.bincount(context, own, k), 1e-12) / np.maximum(1 - np.bincount(context, shorter, k), 1e-12)
    gain = np.bincount(context, n * np.log(own / shorter), k) + (sizes - np.bincount(context, n, k)) * np.log(rest)
    stays = gain >= MIN_GAIN
    return np.where(stays[context], np.log10(own), log_p)[order], np.where(stays, np.log10(rest), 0.0)


def score(docs: DataFrame, tree: Tree, learned: Column) -> DataFrame:
    """Score every text with a tree learned from the rows of ``docs`` where ``learned`` holds.

    Tokens are words, A-Z as a-z, and one end of text. For each row: n_tokens, n_known (tokens seen when
    learning), base_score (log10 probability by single words) and score (by the tree). A NULL or
    empty text is just its end; repeated rows are scored each. Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tree.n_tokens // BUCKET_TOKENS + 1)
    rows = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned")))
    postings = rows.mapInArrow(partial(_postings, tree=spark.sparkContext.broadcast(tree), buckets=buckets), "bucket int, batch long, words binary, word_texts binary, contexts binary, followers binary, own binary")
    sums = postings.groupBy("bucket").applyInArrow(_look_up, "batch long, sums binary, own binary")
    log_total = float(np.log10(tree.total))

    def gather(parts: pa.Table) -> pa.Table:
        return _gathered(parts, log_total)

    return sums.groupBy("batch").applyInArrow(gather, SCORES)


def _batches(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[tuple[list[pa.RecordBatch], list[Tokens]]]:
    """Runs of texts as (their rows, their tokens), within the limits of a batch; one very long text may exceed them."""
    rows, found, n_texts, n_words = [], [], 0, 0
    for batch in batches:
        for texts in text_chunks(batch.column(text_at)):
            if found and (n_texts + len(texts) > BATCH_TEXTS or n_words > BATCH_WORDS):
                yield rows, found
                rows, found, n_texts, n_words = [], [], 0, 0
            rows.append(batch.slice(texts.first, len(texts)))
            found.append(_tokens(texts))
            n_texts, n_words = n_texts + len(texts), n_words + len(found[-1].word)
    if found:
        yield rows, found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found in _batches(batches, 0):
        keys, n = np.unique(np.concatenate([t.word for t in found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])


def _count_followers(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Count what follows each of the given contexts, which are one word longer than those in the tree."""
    tree, contexts = shared.value
    for _, found in _batches(batches, 0):
        cells, logs = [], []
        for tokens in found:
            symbol, log_p, left, keys, lengths = _walk(tree, tokens)
            at, wanted = _found(contexts, keys)
            wanted &= lengths == len(tree.levels) + 1
            cells.append((at[wanted] << SYMBOL_BITS) | symbol[left[wanted]])
            logs.append(log_p[left[wanted]])
        cell, first, n = np.unique(np.concatenate(cells), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.concatenate(logs)[first].astype(np.float32)), pa.array(n)], ["cell", "log_p", "n"])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of equal keys."""
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return begins, np.diff(np.append(begins, len(keys)))


def _packed(keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> Iterator[tuple[bytes, bytes]]:
    """For each bucket of keys: its distinct keys with their numbers of rows, and the rows' columns one after another."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    columns = [c[order] for c in columns]
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)
    edges = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)])).astype(np.int64)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        begins, sizes = _runs(keys[a:b])
        yield keys[a:b][begins].tobytes() + sizes.astype(np.uint32).tobytes(), b"".join(c[a:b].tobytes() for c in columns)


def _postings(batches: Iterator[pa.RecordBatch], tree, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for each bucket: rare words and contexts of a batch, with the texts they occur in.

    One row of a batch also has ``own``: the ids of its texts and what the frequent part of the tree says.
    """
    tree: Tree = tree.value
    rare = len(tree.log_root) - 1
    number = TaskContext.get().partitionId() << 24
    for rows, found in _batches(batches, 1):
        n = sum(map(len, rows))
        own = np.zeros((6, n))  # tokens, known, base sum, tree sum, learned, has an id
        ids = np.concatenate([r.column(0).fill_null(0).to_numpy() for r in rows])
        own[4] = np.concatenate([r.column(2).to_numpy(zero_copy_only=False) for r in rows])
        own[5] = np.concatenate([r.column(0).is_valid().to_numpy(zero_copy_only=False) for r in rows])
        words, contexts, first = [], [], 0
        for r in rows:
            tokens = found.pop(0)  # so that tokens are let go once they are read
            k = len(r)
            at = slice(first, first + k)
            symbol, log_p, left, keys, _ = _walk(tree, tokens)
            single = symbol < rare
            count = np.where(single, tree.counts[np.minimum(symbol, rare - 1)], 0)
            own[0, at] = np.bincount(tokens.text, minlength=k)
            own[1, at] = np.bincount(tokens.text, count > 0, k)
            own[2, at] = np.bincount(tokens.text, np.where(single, np.log10(count + 0.5), 0), k)
            own[3, at] = np.bincount(tokens.text, log_p - np.where(single, 0, tree.log_rare), k)
            text = ((tokens.text + first) * 2 + own[4, at].astype(np.int64)[tokens.text]).astype(np.uint16)
            words.append((tokens.word[~single], text[~single]))
            contexts.append((keys, symbol[left].astype(np.uint32), log_p[left].astype(np.float16), text[left]))
            first += k
        word, word_text = map(np.concatenate, zip(*words, strict=True))
        key, symbol, log_p, text = map(np.concatenate, zip(*contexts, strict=True))
        words, contexts = [], []
        planes = [symbol.astype(np.uint16), (symbol >> 16).astype(np.uint8), log_p, text]
        home = int(mix(np.array([number], np.uint64))[0] % np.uint64(buckets))
        parts = zip(_packed(word, [word_text], buckets), _packed(key, planes, buckets), strict=True)
        for i, (of_words, of_contexts) in enumerate(parts):
            if i == home or of_words[0] or of_contexts[0]:
                extra = np.concatenate((ids.view(np.float64), own.ravel())).tobytes() if i == home else None
                columns = [pa.array([i], pa.int32()), pa.array([number]), *(pa.array([v], pa.binary()) for v in (*of_words, *of_contexts, extra))]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "batch", "words", "word_texts", "contexts", "followers", "own"])
        number += 1


def _unpacked(keys: list[pa.Buffer], rows: list[pa.Buffer], kinds: list[type]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Number of the key of each row, the rows' columns, and the rows of each block, from what ``_packed`` made."""
    distinct = [np.frombuffer(x, np.uint64, len(x) // 12) for x in keys]
    sizes = [np.frombuffer(x, np.uint32, offset=len(x) // 12 * 8) for x in keys]
    _, which = np.unique(np.concatenate(distinct), return_inverse=True)
    lengths = np.array([s.sum() for s in sizes], np.int64)
    columns, at = [], np.zeros(len(rows), np.int64)
    for kind in kinds:
        columns.append(np.concatenate([np.frombuffer(x, kind, n, a) for x, n, a in zip(rows, lengths, at, strict=True)]))
        at += lengths * np.dtype(kind).itemsize
    return np.repeat(which.astype(np.int32), np.concatenate(sizes)), columns, lengths


def _look_up(rows: pa.Table) -> pa.Table:
    """Learn a bucket's rare words and contexts from all batches, and add up for each text what they change."""
    words, word_texts, contexts, followers = ([x.as_buffer() for x in rows.column(c)] for c in ("words", "word_texts", "contexts", "followers"))
    word, (word_text,), n_words = _unpacked(words, word_texts, [np.uint16])
    count = np.bincount(word, word_text & 1)[word] if len(word) else np.zeros(0)
    key, (low, high, log_p, text), n_followers = _unpacked(contexts, followers, [np.uint16, np.uint8, np.float16, np.uint16])
    gain = learned_gain(key, low | (high.astype(np.int32) << 16), log_p, text & 1)
    sums = []
    for a, n, b, m in zip(np.cumsum(n_words) - n_words, n_words, np.cumsum(n_followers) - n_followers, n_followers, strict=True):
        size = 1 + max(int(x.max(initial=0)) for x in (word_text[a : a + n] >> 1, text[b : b + m] >> 1))
        at, seen = word_text[a : a + n] >> 1, count[a : a + n]
        logs = np.bincount(at, np.log10(seen + 0.5), size)
        others = np.bincount(at, seen > 0, size), np.bincount(text[b : b + m] >> 1, gain[b : b + m], size)
        sums.append(np.concatenate((logs, np.concatenate(others).astype(np.float32).view(np.float64))).tobytes())
    return pa.table({"batch": rows.column("batch"), "sums": pa.array(sums, pa.binary()), "own": rows.column("own")})


def learned_gain(key: np.ndarray, symbol: np.ndarray, log_p: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """For each token, how much its context changes its log10 probability: nothing if the context doesn't stay."""
    gain = np.zeros(len(key))
    for part in range(PARTS):
        at = np.flatnonzero(key % PARTS == part)
        if len(at):
            gain[at] = _gain_of_part(key[at].astype(np.int64) // PARTS, symbol[at], log_p[at], learned[at])
    return gain


def _gain_of_part(key: np.ndarray, symbol: np.ndarray, log_p: np.ndarray, learned: np.ndarray) -> np.ndarray:
    cells, first, which = np.unique((key << SYMBOL_BITS) | symbol, return_index=True, return_inverse=True)
    context = cells >> SYMBOL_BITS
    n, size = np.bincount(which, learned), np.bincount(key, learned)
    shorter = 10.0 ** log_p[first].astype(np.float64)
    change = np.log((n + SMOOTHING * shorter) / ((size[context] + SMOOTHING) * shorter))
    stays = np.bincount(context, n * change) >= MIN_GAIN
    return np.where(stays[context], change / np.log(10), 0.0)[which]


def _gathered(parts: pa.Table, log_total: float) -> pa.Table:
    """Scores of a batch's texts from what each bucket adds."""
    own = np.frombuffer(next(x for x in parts.column("own").to_pylist() if x is not None)).reshape(7, -1)
    ids, (n, known, base, tree, learned, has_id) = own[0].view(np.int64), own[1:].copy()
    for x in parts.column("sums").to_pylist():
        k = len(x) // 16
        logs, (more_known, gain) = np.frombuffer(x, np.float64, k), np.frombuffer(x, np.float32, offset=8 * k).reshape(2, k)
        known[:k] += more_known
        base[:k] += logs
        tree[:k] += logs + gain
    columns = [pa.array(ids, mask=has_id == 0), pa.array(learned > 0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base - n * log_total), pa.array(tree)]
    return pa.table(columns, ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

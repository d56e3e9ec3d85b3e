"""Near-duplicate documents: a similarity join on sets of word shingles, without comparing all pairs.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles. The shingles of a set,
in the order of their hashes, are cut into more runs than there can be differences; similar sets then
share a whole run. So the join index holds combinations of shingles: long runs in large sets, single
shingles in small ones. Runs with few or only common shingles are left out wherever similar sets
must share another one, so a passage that thousands of documents share makes no candidates by itself.
Large sets have many runs, of which unrelated ones share a few by chance; they are candidates only if they share
as many as similar sets must, and then leave out the most frequent. Otherwise long documents would grow together
into one group as a corpus grows. Candidates are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import bounded, connected_components, in_small_batches, stored
from panelspark.llm.text_arrays import combined, mix, span_hashes, text_chunks, word_spans

#: Sets that are compared with each other in one step; larger candidate groups are compared block by block.
SETS_AT_ONCE = 1500
#: Shingles that are matched in one step, which bounds the temporary arrays.
SHINGLES_AT_ONCE = 1_000_000
#: Bytes of each shingle's hash that are sent for the comparison: two shingles look alike once in 10^12.
SENT_BYTES = 5
#: Shingles are counted in this many classes, by their last bits, to find the common ones.
CLASSES = 1 << 20
#: Sets of which similar ones have no more runs in common than this are candidates as soon as they share one.
FEW_RUNS = 15
#: A run that more sets have counts as one that so many have; up to there a task holds its sets at once.
MOST_SHARED = 1_000_000
#: Rows of the index that are looked through in one step.
KEYS_AT_ONCE = 200_000


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by ``100 * |a & b| >= percent * |a | b|`` on their shingle sets, A-Z as a-z.

    One row for each row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and n_links (documents linked directly, copies included). A text with fewer words than a
    shingle counts as one shingle. Texts that are NULL, empty or blank have no shingles and no links.
    Rows with the same doc_id are documents of their own. Other columns are ignored.
    """
    docs = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text"))
    sets = stored(docs.mapInArrow(partial(_digests, k=shingle_words), "doc_id long, n_shingles long, node long"), "shingle-sets")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))

    common = common_classes(docs, shingle_words)
    runs = docs.mapInArrow(partial(_run_keys, k=shingle_words, percent=percent, common=common), "key long, node long, least long")
    shared = runs.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, "key long, node long, least long, sets long")
    frequent = Window.partitionBy("node", "least").orderBy(F.desc("sets"), "key")
    telling = shared.withColumn("nth", F.row_number().over(frequent)).where("nth >= least").select("key", "node")
    sharing = telling.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_sharing, "a long, b long")
    group = connected_components(sharing)
    group = stored(group.union(group.select("root", "root").distinct()).withColumnRenamed("root", "cluster"), "candidates")

    links = _verified(docs, nodes.join(group, "node"), shingle_words, percent)
    root = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = nodes.join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left").join(root, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    component = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    linked = linked.join(component, "root").select("node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sets.join(linked, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def common_classes(docs: DataFrame, k: int) -> np.ndarray:
    """The classes with more than twice as many shingles as the average class, counted over all documents.

    A task reports only classes that stand out among its own documents. The result is a hint: whatever
    it holds, similar sets share a run.
    """
    counts = docs.mapInArrow(partial(_class_counts, k=k), "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    counts = stored(counts, "shingle-classes")
    total = counts.where("class = -1").first()
    found = counts.where(F.col("class") >= 0).where(F.col("n") > 2 * (total["n"] if total else 0) / CLASSES + 10)
    return np.array([r["class"] for r in found.select("class").collect()], np.int64)  # at most half of the classes


def _verified(docs: DataFrame, candidates: DataFrame, k: int, percent: int) -> DataFrame:
    """Compare the sets of each cluster: for each node one it is connected with and how many documents it is linked to."""
    sizes = candidates.groupBy("cluster").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / SETS_AT_ONCE)
    candidates = candidates.join(sizes, "cluster").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    candidates = stored(candidates, "candidate-sets")
    n = candidates.count()
    chosen = bounded(candidates)
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["first_doc"])).select("node", "cluster", "copies", "block", "blocks", "text")
    sets = texts.mapInArrow(partial(_shingle_rows, k=k), "node long, cluster long, copies long, block long, blocks long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("*", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    bins = max(1, n // SETS_AT_ONCE)  # small clusters share a task

    def compare(sets: pa.Table) -> pa.Table:
        return _compare(sets, percent)

    return stored(pairs.withColumn("bin", F.pmod(F.xxhash64("cluster"), F.lit(bins))).groupBy("bin", "i", "j").applyInArrow(compare, "node long, root long, n_links long"), "links")


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its row and its set of shingles, as ascending hashes."""
    for texts in text_chunks(column):
        starts, lengths, text = word_spans(texts)
        words = span_hashes(texts.data, starts, lengths, fold_case=True)
        n = max(0, len(words) - k + 1)
        windows = combined([words[i : i + n] for i in range(k)])
        begins = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        for i, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
            if b - a >= k:
                found = np.unique(windows[a : b - k + 1])
            else:
                found = combined([words[j : j + 1] for j in range(a, b)]) if b > a else words[:0]
            yield texts.first + i, found


def packed(shingles: np.ndarray) -> bytes:
    """The leading bytes of each hash."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    """The hashes that were packed, with zeros for what was left out."""
    leading = np.frombuffer(raw, np.uint8).reshape(-1, SENT_BYTES)
    return np.pad(leading, ((0, 0), (0, 8 - SENT_BYTES))).view(">u8").ravel().astype(np.uint64)


def digest(shingles: np.ndarray) -> int:
    """A 64-bit value that equal sets share."""
    return int(mix(np.array([mix(shingles).sum()], np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def run_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of runs of shingles: two different sets that reach the threshold share at least one."""
    return np.concatenate([shingles[:0], *(keys for keys, _ in runs_by_class(shingles, percent, common))])


def runs_by_class(shingles: np.ndarray, percent: int, common: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """For each size class of a set the hashes of its runs, and how many of them it shares at least with every similar set.

    With n shingles in the smaller set, similar sets differ in at most ``n * (100 - percent) / percent``
    shingles. Sets are classed by size; a class has more runs than its sets can have differences, and
    a set also takes the runs of lower classes in which a smaller partner can lie. Runs with few shingles
    that aren't ``common``, and empty ones, count only for sets with so many of them that too few others
    might be the same.
    """
    n, spread, found = len(shingles), 100 - percent, []
    rare = ~common
    low = -(-percent // spread) if spread else n + 1  # smaller sets are similar only if equal
    while low <= n:
        high = low + low // 2 + 1
        if high * 100 > n * percent:
            differences = (high - 1) * spread // percent
            runs = differences + 4 + differences // 4
            run = ((shingles >> np.uint64(32)) * np.uint64(runs) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(run, prepend=-1))
            label = np.uint64(low << 32) + run[first].astype(np.uint64)
            key = mix(np.add.reduceat(mix(shingles), first) + mix(label))
            n_rare = np.add.reduceat(rare, first, dtype=np.int64)
            equal = runs - differences  # so many runs at least are the same in similar sets
            least_shared = 1 + max(0, equal - FEW_RUNS) // 4
            spare = equal - least_shared  # so many may be left out
            for least in (3, 2, 1, 0):
                telling = n_rare >= least
                if runs - telling.sum() <= spare:
                    break
            key = key[telling]
            if runs - len(first) > spare:
                empty = np.setdiff1d(np.arange(runs), run)
                key = np.concatenate((key, mix(mix(np.uint64(low << 32) + empty.astype(np.uint64)))))
            found.append((key, least_shared))
        low = high
    return found


def _longs(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names.split())


def _digests(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), digest(s)) for _, s in shingle_sets(batch.column(1), k)]
        n, node = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(node)], ["doc_id", "n_shingles", "node"])


def _class_counts(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    counts, waiting, held = np.zeros(CLASSES, np.int64), [], 0
    for batch in batches:
        for _, s in shingle_sets(batch.column(1), k):
            waiting.append(s & np.uint64(CLASSES - 1))
            held += len(s)
            if held > CLASSES:
                counts += np.bincount(np.concatenate(waiting).view(np.int64), minlength=CLASSES)
                waiting, held = [], 0
    if held:
        counts += np.bincount(np.concatenate(waiting).view(np.int64), minlength=CLASSES)
    found = np.flatnonzero(counts > 1.5 * counts.mean() + 3)
    yield _longs("class n", np.append(found, -1), np.append(counts[found], counts.sum()))  # -1 stands for all


def _run_keys(batches: Iterator[pa.RecordBatch], k: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    is_common = np.zeros(CLASSES, bool)
    is_common[common] = True
    seen = set()  # copies within a task are indexed once

    def rows(found: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        keys, nodes, least = zip(*found, strict=True)
        n = [len(x) for x in keys]
        return _longs("key node least", np.concatenate(keys), np.repeat(nodes, n), np.repeat(least, n))

    for batch in batches:
        found, waiting = [], 0
        for _, s in shingle_sets(batch.column(1), k):
            node = digest(s)
            if len(s) and node not in seen:
                seen.add(node)
                own = runs_by_class(s, percent, is_common[s & np.uint64(CLASSES - 1)])
                found += [(keys, node, least) for keys, least in own]
                waiting += sum(len(keys) for keys, _ in own)
                if waiting > 500_000:
                    yield rows(found)
                    found, waiting = [], 0
        if waiting:
            yield rows(found)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node, those whose key several nodes have, once each, with the number of these nodes."""
    held: list[np.ndarray] = []  # rows of a key that may go on
    many = None  # a key with more nodes than are held at once

    def counted(columns: list[np.ndarray]) -> pa.RecordBatch:
        key = columns[0]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        n = np.diff(np.append(first, len(key)))
        sets = np.repeat(np.where(key[first] == many, MOST_SHARED, np.minimum(n, MOST_SHARED)), n)
        return _longs("key node least sets", *(c[sets > 1] for c in (*columns, sets)))

    for rows in _in_steps(batches):
        rows = [np.concatenate(c) for c in zip(held, rows, strict=True)] if held else rows
        key, node = rows[:2]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))
        rows = [c[new] for c in rows]
        key = rows[0]
        last = int(np.searchsorted(key, key[-1]))
        if len(key) - last > MOST_SHARED:
            last, many = len(key) - 1, key[-1]
        if last:
            yield counted([c[:last] for c in rows])
        held = [c[last:] for c in rows]
    if held:
        yield counted(held)


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of several batches at a time."""
    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append([np.asarray(c) for c in batch.columns])
            n += batch.num_rows
        if n >= KEYS_AT_ONCE:
            yield [np.concatenate(c) for c in zip(*waiting, strict=True)]
            waiting, n = [], 0
    if n:
        yield [np.concatenate(c) for c in zip(*waiting, strict=True)]


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node, each node with the first node of its key."""
    last_key, hub = None, None
    for batch in batches:
        key, node = (np.asarray(c) for c in batch.columns)
        if not len(key):
            continue
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        hubs = node[first]
        if key[0] == last_key:
            hubs[0] = hub
        last_key, hub = key[-1], hubs[-1]
        hubs = np.repeat(hubs, np.diff(np.append(first, len(key))))
        pairs = np.unique(np.stack((hubs, node))[:, hubs != node], axis=1)
        if pairs.size:
            yield _longs("a b", pairs[0], pairs[1])


def _shingle_rows(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column(0).to_pylist()
        found = [(i, packed(s)) for i, s in shingle_sets(batch.column(5), k) if digest(s) == nodes[i]]  # ids may repeat
        rows = pa.RecordBatch.from_arrays(batch.columns[:5], batch.schema.names[:5]).take(pa.array([i for i, _ in found], pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([s for _, s in found], pa.binary())], [*rows.schema.names, "shingles"])


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """All sets of one block with each other, or with those of another block."""
    node, cluster, copies, block, i, j = (table.column(c).to_numpy() for c in ("node", "cluster", "copies", "block", "i", "j"))
    shingles = table.column("shingles").to_pylist()
    order = np.lexsort((node, block, cluster))
    order = order[np.concatenate(([True], np.diff(node[order]) != 0))]  # repeated rows
    out = []
    for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        if len(rows) < 2:
            continue
        split = int((block[rows] == i[0]).sum()) if i[0] != j[0] else 0
        if i[0] != j[0] and split in (0, len(rows)):
            continue
        linked = linked_sets([unpacked(shingles[r]) for r in rows], percent, split)
        n_links = np.array([copies[rows[own]].sum() for own in linked])
        np.fill_diagonal(linked, True)
        root = np.arange(len(rows))
        while True:
            lower = np.array([root[own].min() for own in linked])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        some = n_links > 0
        out.append(np.stack((node[rows], node[rows[root]], n_links))[:, some])
    found = np.concatenate(out, 1) if out else np.zeros((3, 0), np.int64)
    return pa.table({"node": found[0], "root": found[1], "n_links": found[2].astype(np.int64)})


def linked_sets(sets: list[np.ndarray], percent: int, split: int = 0) -> np.ndarray:
    """Which of the sets reach the threshold with each other, as a square matrix with an empty diagonal.

    With ``split``, only the sets before it are compared with those from it on.
    """
    n = np.array([len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)), np.float32)
    steps = -(-int(n.sum()) // SHINGLES_AT_ONCE)
    edges = np.array([i * 2**64 // steps for i in range(1, steps)], np.uint64)
    for part in zip(*(np.split(s, np.searchsorted(s, edges)) for s in sets), strict=True):
        _count_common(part, common, split)
    if split:
        common += common.T
    linked = np.zeros(common.shape, bool)
    for i in range(0, len(sets), 256):
        both = common[i : i + 256].astype(np.int64)
        linked[i : i + 256] = 100 * both >= percent * (n[i : i + 256, None] + n - both)
    np.fill_diagonal(linked, False)
    return linked


def _count_common(sets: tuple[np.ndarray, ...], common: np.ndarray, split: int) -> None:
    """Add to ``common`` how many shingles each two sets share."""
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[which] > 1
    column = (np.cumsum(count > 1) - 1)[which[shared]]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        if split:
            common[:split, split:] += has[:split] @ has[split:].T
        else:
            common += has @ has.T

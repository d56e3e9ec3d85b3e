"""Packing of tokenised documents into windows of a fixed capacity by multiway differencing.

Each task packs its own documents, some hundred windows at a time, so nothing is shuffled and memory
is bounded; only the last windows of a task can stay partly empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.graph import in_small_batches
from panelspark.llm.text_arrays import text_chunks
from panelspark.llm.tokens import encoder

#: Windows that are balanced against each other at a time.
WINDOWS_AT_ONCE = 192

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: np.ndarray, k: int) -> np.ndarray:
    """Assign items to k windows with nearly equal sums (Karmarkar-Karp): the window of each item.

    Every item starts as a partition of its own. The two partial partitions with the widest spread
    are merged again and again, the fullest windows of one with the emptiest of the other.
    """
    n = len(sizes)
    if k <= 1 or not n:
        return np.zeros(n, np.int64)
    heap = []
    for i, s in enumerate(sizes.tolist()):
        sums, node = np.zeros(k, np.int64), np.full(k, -1)
        sums[-1], node[-1] = s, i  # sums ascend
        heap.append((-s, i, sums, node))
    heapq.heapify(heap)
    joined: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    made = n
    while len(heap) > 1:
        _, _, sums, node = heapq.heappop(heap)
        _, tie, other, more = heap[0]
        other, more = other[::-1], more[::-1]
        both = np.flatnonzero((node >= 0) & (more >= 0))
        merged = np.maximum(node, more)
        if len(both):
            new = np.arange(made, made + len(both))
            joined.append((new, node[both], more[both]))
            merged[both] = new
            made += len(both)
        total = sums + other
        order = np.argsort(total, kind="stable")
        total, merged = total[order], merged[order]
        heapq.heapreplace(heap, (int(total[0] - total[-1]), tie, total, merged))
    window = np.full(made, -1)
    last = heap[0][3]
    window[last[last >= 0]] = np.flatnonzero(last >= 0)
    for new, left, right in reversed(joined):
        window[left] = window[right] = window[new]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Fill as few windows as hold all items: for each window its parts (item, start in the item, length).

    Differencing balances the windows; where a sum still exceeds the capacity, the excess is cut off
    and goes to windows with room. The window count rises whenever all windows together are exceeded.
    """
    k = -(-int(sizes.sum()) // capacity)
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(k)]
    room = [capacity] * k
    excess = []
    for item, (w, size) in enumerate(zip(differencing(sizes, k).tolist(), sizes.tolist(), strict=True)):
        fits = min(size, room[w])
        if fits:
            windows[w].append((item, 0, fits))
            room[w] -= fits
        if fits < size:
            excess.append((item, fits, size - fits))
    emptiest = sorted(range(k), key=room.__getitem__)
    for item, start, left in excess:
        while left:
            w = emptiest[-1]
            fits = min(left, room[w])
            if fits:
                windows[w].append((item, start, fits))
                start, left, room[w] = start + fits, left - fits, room[w] - fits
            if not room[w]:
                emptiest.pop()
    return windows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Token sequences of at most ``capacity`` ids that hold every document once, ``end_id`` after each.

    One row for each piece of a document: ``ids`` (unsigned 32-bit little-endian), where they begin in
    the document (``start``) and in the sequence (``offset``), and the document's length with its end
    id. Documents longer than a sequence are cut. A NULL or empty text is just its end id, repeated
    rows are packed each, and an empty table gives no rows. Other columns are ignored.
    """
    work = partial(_pack_partition, tokenizer_path=tokenizer_path, end_id=end_id, capacity=capacity)
    return in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(work, PIECES)


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_path).encode
    sequence = TaskContext.get().partitionId() << 33
    waiting: list[tuple[int | None, int, np.ndarray, int]] = []  # document, start, ids, document's length
    held = 0
    for batch in batches:
        doc_ids = batch.column(0)
        for texts in text_chunks(batch.column(1)):
            ids, lengths = encode(texts)
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4")  # each document's end id follows its last
            ends += np.arange(1, len(ends) + 1)
            full = []
            for doc, end, n in zip(doc_ids.slice(texts.first, len(texts)).to_pylist(), ends.tolist(), (lengths + 1).tolist(), strict=True):
                own, whole = ids[end - n : end], n - n % capacity
                full += [(doc, at, own[at : at + capacity], n) for at in range(0, whole, capacity)]
                if whole < n:
                    waiting.append((doc, whole, own[whole:], n))
                    held += n - whole
            if full:
                yield _rows([(*piece, sequence + i, 0) for i, piece in enumerate(full)])
                sequence += len(full)
            if held >= WINDOWS_AT_ONCE * capacity:
                rows, used = _balanced(waiting, capacity, sequence)
                yield rows
                sequence, waiting, held = sequence + used, [], 0
    if waiting:
        yield _balanced(waiting, capacity, sequence)[0]


def _balanced(pieces: list[tuple], capacity: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    windows = fill_windows(np.array([len(p[2]) for p in pieces]), capacity)
    rows = []
    for i, parts in enumerate(windows):
        offset = 0
        for item, start, n in parts:
            doc, at, ids, total = pieces[item]
            rows.append((doc, at + start, ids[start : start + n], total, sequence + i, offset))
            offset += n
    return _rows(rows), len(windows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*rows, strict=True)
    long = pa.int64()
    columns = [pa.array(doc, long), pa.array(start, long), pa.array([x.tobytes() for x in ids], pa.binary()), *(pa.array(x, long) for x in (total, sequence, offset))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

"""Token ids of a corpus as shards of fixed-width bit-packed blocks, in ascending document order.

A shard is one Parquet file; each of its rows is a block: the ids of consecutive whole documents, every
id in as few bits as the vocabulary needs, with the documents' ids and the offset where each begins.
Since all ids are equally wide, any document unpacks on its own from its offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import in_small_batches
from panelspark.llm.text_arrays import text_chunks
from panelspark.llm.tokens import encoder

BLOCKS = "shard long, block long, block_start long, n_ids long, width int, doc_ids array<long>, doc_offsets array<long>, payload binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids one after another, ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop``, reading only the bytes that hold them."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(payload, f"<u{size}", stop - start, start * size).astype("<u4")
    first = start * width // 8
    raw = np.frombuffer(payload, np.uint8, -(-stop * width // 8) - first, first)
    skip = start * width - first * 8
    bits = np.unpackbits(raw, bitorder="little")[skip : skip + (stop - start) * width].reshape(-1, width)
    return np.packbits(np.pad(bits, ((0, 0), (0, 32 - width))), axis=1, bitorder="little").view("<u4").ravel()


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, vocabulary: int) -> None:
    """Write the shards of all documents to the new folder ``path``.

    A NULL or empty text is just ``end_id``; repeated documents are written each, equal ids side by
    side; rows without an id come first. Other columns are ignored.
    """
    work = partial(_encode_partition, tokenizer_path=tokenizer_path, end_id=end_id, width=bits_for(vocabulary))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_small_batches(rows).mapInArrow(work, BLOCKS).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: its ids (unsigned 32-bit little-endian) and how many ids come before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # a row for each shard
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    return blocks.join(before, "shard").select("width", F.col("shard_start") + F.col("block_start"), "doc_ids", "doc_offsets", "payload").mapInArrow(_decode_blocks, DOCUMENTS)


def _encode_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_path).encode
    shard, block, written = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            ids, lengths = encode(texts)
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id)
            offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            values = [[shard], [block], [written], [len(ids)], [width], [batch.column(0).slice(texts.first, len(texts)).to_pylist()], [offsets], [pack_bits(ids, width)]]
            types = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "block", "block_start", "n_ids", "width", "doc_ids", "doc_offsets", "payload"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)
            block, written = block + 1, written + len(ids)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width, start, doc_ids, doc_offsets, payload = batch.columns
        for i in range(len(batch)):
            offsets = np.asarray(doc_offsets[i].values)
            ids = unpack_bits(payload[i].as_buffer(), width[i].as_py(), 0, int(offsets[-1]))
            binary = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
            columns = [doc_ids[i].values, pa.array(offsets[:-1] + start[i].as_py()), pa.array(np.diff(offsets)), binary.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

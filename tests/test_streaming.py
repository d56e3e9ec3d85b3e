"""Streaming jobs equal their batch counterparts for any split and order, also across restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import as_bag, data_dir
from panelspark.operators import quality, revisions
from panelspark.plans import incremental
from panelspark.streaming import jobs as stream


def write_parts(folder, table, parts, start=0):
    """Write ``parts`` (lists of row indices) as files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(parts, start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(pa.array(idx, type=pa.int64())), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def reader(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("rows_per_bucket", [incremental.ROWS_PER_BUCKET, 200])
def test_merge_stream_with_late_older_rows(spark, tmp_path, rows_per_bucket):
    table = pq.read_table(f"{data_dir('odd')}/panel_raw.parquet")
    loaded = table.column("loaded_at").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: loaded[i], reverse=True)  # newest first
    k = len(order) // 3
    parts = [order[:k], order[k:2 * k], order[2 * k:]]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.read.parquet(f"{data_dir('odd')}/panel_raw.parquet").schema
    write_parts(src, table, parts[:1])
    stream.merge_stream(reader(spark, src, schema), out, ckpt, rows_per_bucket=rows_per_bucket).awaitTermination()
    write_parts(src, table, parts[1:], start=1)
    stream.merge_stream(reader(spark, src, schema), out, ckpt, rows_per_bucket=rows_per_bucket).awaitTermination()
    want = revisions.merge_current(spark.read.parquet(f"{data_dir('odd')}/panel_raw.parquet"))
    assert as_bag(stream.current_table(spark, out).collect()) == as_bag(want.collect())


def test_raw_checks_stream(spark, tmp_path):
    path = f"{data_dir('sf0.01')}/panel_raw.parquet"
    table = pq.read_table(path)
    idx = list(range(table.num_rows))
    parts = [idx[i::3] for i in range(3)]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_parts(src, table, parts)
    rules_df = spark.read.parquet(f"{data_dir('sf0.01')}/check_rules.parquet")
    raw_stream = reader(spark, src, spark.read.parquet(path).schema)
    stream.raw_checks_stream(raw_stream, quality.read_rules(rules_df, "raw"), out, ckpt).awaitTermination()
    got = stream.raw_checks_report(spark, rules_df, out)
    want = quality.quality_report(spark.read.parquet(path), rules_df, "raw").drop("blocking")
    assert as_bag(got.collect()) == as_bag(want.collect())
    counts = [spark.read.parquet(d).first().asDict() for d in stream._batch_dirs(spark, f"{out}/counts")]
    assert len(counts) == 3
    for a, b in zip(counts, counts[1:]):
        assert all(b[c] >= a[c] for c in a)

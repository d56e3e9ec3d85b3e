"""Fetched files: landed by their content, then loaded record by record.

A fetch is intact if its body arrived with the length and checksum that its source declared. The first intact fetch
of a path lands: its bytes become one file of the landing zone, which is never written again. Loading
reads the landed files, not the fetches. Records are split by one regular expression that follows quotes across
line breaks, then bound to the raw columns by the header of their file, as lines of landed files are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.schemas import RAW_COLUMNS
from panelspark.sources import tables
from panelspark.sources.landed import BOM, typed_records

MISSING_COLUMN = "missing_column"

# A quoted field up to its closing quote; quotes are doubled inside. Possessive repeats keep long fields off the stack.
_OPENED = r'"[^"]*+(?:""[^"]*+)*+'
# What follows the closing quote, like a quote inside an unquoted field, is plain text.
_FIELD = rf'(?:{_OPENED}"[^,\n]*+|(?!")[^,\n]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# When records are split, a quote that is never closed takes all that follows.
_PART = rf'(?:{_OPENED}(?:"[^,\n]*+|\z)|[^,\n]*+)'
_RECORD = rf"{_PART}(?:,{_PART})*+(?:\n|\z)"


def judge_fetches(fetches: DataFrame) -> DataFrame:
    """For each fetch whether its path lands with it: ``landed``, ``skipped`` (an earlier one did) or ``failed``, and why.

    Only facts about the content are shuffled, not the content.
    """
    size, digest = F.octet_length("content").cast("long"), F.sha2(F.col("content").cast("binary"), 256)
    facts = fetches.select("file_id", "object_path", "fetched_at", "http_status", "declared_bytes", F.lower("declared_sha256").alias("declared"),
                           size.alias("content_bytes"), digest.alias("content_sha256"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") >= 400), "http_status")
        .when(F.col("content_bytes").isNull(), "no_content")
        .when(F.col("content_bytes") != F.col("declared_bytes"), "length")
        .when(F.col("content_sha256") != F.col("declared"), "checksum")
    )
    turn = F.struct("fetched_at", "file_id")
    first = F.min(F.when(F.col("reason").isNull(), turn)).over(Window.partitionBy("object_path"))
    judged = facts.withColumn("reason", reason).withColumn("_first", first)
    outcome = F.when(F.col("_first") == turn, "landed").when(F.col("_first") < turn, "skipped").otherwise("failed")
    return judged.withColumn("outcome", outcome).select(
        "file_id", "object_path", "outcome", F.when(F.col("outcome") == "failed", F.col("reason")).alias("reason"), "content_bytes", "content_sha256")


def file_name(object_path: Column) -> Column:
    """The name of a path's file in the landing zone: part of its hash, which tells paths apart, and its readable end."""
    readable = F.regexp_replace(object_path, "[^A-Za-z0-9.-]", "_")
    return F.concat(F.substring(F.sha2(object_path, 256), 1, 20), F.lit("-"), F.right(readable, F.lit(100)))


def land_files(fetches: DataFrame, judged: DataFrame, zone: str) -> int:
    """Write the content of landed fetches unchanged into ``zone``, one file for each path; returns how many files were new.

    A file appears under its name only when it is whole, and one that is there is left alone.
    """
    landed = judged.where("outcome = 'landed'").select("file_id")
    files = fetches.join(landed, "file_id", "left_semi").select(file_name(F.col("object_path")).alias("name"), F.col("content").cast("binary"))
    return files.mapInArrow(partial(_write_files, zone=zone), "written long").agg(F.sum("written")).first()[0] or 0


def _write_files(batches: Iterator[pa.RecordBatch], zone: str) -> Iterator[pa.RecordBatch]:
    if zone.startswith("file:/") and not zone.startswith("file://"):  # Hadoop's way to write local paths
        zone = "file://" + zone.removeprefix("file:")
    store, folder = fs.FileSystem.from_uri(zone)
    store.create_dir(folder)
    for batch in batches:
        written = 0
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if store.get_file_info(f"{folder}/{name}").type == fs.FileType.NotFound:
                unfinished = f"{folder}/.{name}-{uuid4().hex}"  # readers skip names that begin with a dot
                with store.open_output_stream(unfinished) as out:
                    out.write(content.as_buffer())
                store.move(unfinished, f"{folder}/{name}")
                written += 1
        yield pa.RecordBatch.from_arrays([pa.array([written])], ["written"])


def landed_files(spark: SparkSession, judged: DataFrame, zone: str) -> DataFrame:
    """The landed files as they lie in ``zone``, without empty ones: (file_id, content)."""
    if not tables.path_exists(spark, zone):
        return spark.createDataFrame([], "file_id long, content string")
    files = spark.read.format("binaryFile").load(zone).select(F.element_at(F.split("path", "/"), -1).alias("name"), F.col("content").cast("string"))
    return judged.where("outcome = 'landed'").select("file_id", file_name(F.col("object_path")).alias("name")).join(files, "name").drop("name")


def _fields(record: Column) -> Column:
    """Values of a well-formed record: quotes removed, doubled ones undone, empty as NULL; NULL for other records."""

    def value(field: Column) -> Column:
        inside, behind = (F.regexp_extract(field, rf'(?s)\A({_OPENED})"(.*)\z', i) for i in (1, 2))
        quoted = F.concat(F.replace(F.substring(inside, F.lit(2), F.length(inside)), F.lit('""'), F.lit('"')), behind)
        return F.nullif(F.when(F.startswith(field, F.lit('"')), quoted).otherwise(field), F.lit(""))

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)
    return F.when(record.rlike(_WELL_FORMED), F.transform(fields, value))


def judge_records(files: DataFrame) -> DataFrame:
    """Every record of the files, the header (``record_no`` 0) and blank ones left out, with its verdict and typed values.

    If a header lacks one of the raw columns, the reason of all its file's records is ``missing_column``.
    """
    text = F.when(F.startswith("content", F.lit(BOM)), F.substring("content", 2, 2**31 - 1)).otherwise(F.col("content"))
    ended = F.regexp_replace(F.regexp_extract("text", rf"\A{_RECORD}", 0), r"\r?\n\z", "")
    with_header = files.select("file_id", text.alias("text")).select("file_id", "text", _fields(ended).alias("header_columns"))
    # the outer form keeps Spark from splitting each text twice
    records = with_header.select("file_id", "header_columns", F.posexplode_outer(F.regexp_extract_all("text", F.lit(_RECORD), 0)).alias("record_no", "record"))
    records = records.where("record_no > 0").withColumn("record", F.regexp_replace("record", r"\r?\n\z", "")).where("record != ''")
    # one file may hold a large share of all records: deal them out before the work on their fields
    records = records.repartition("file_id", "record_no").withColumns({"fields": _fields(F.col("record")), "blank": F.lit(False)})
    complete = F.size(F.array_intersect("header_columns", F.array(*map(F.lit, RAW_COLUMNS)))) == len(RAW_COLUMNS)
    judged = typed_records(records.withColumn("complete", F.coalesce(complete, F.lit(False))), ["file_id", "record_no", "record", "complete"])
    return judged.withColumn("reason", F.when(~F.col("complete"), MISSING_COLUMN).otherwise(F.col("reason"))).drop("complete")


def load_files(files: DataFrame, place: str) -> DataFrame:
    """Load files into the table ``source_raw`` in ``place``, which is replaced, and return it.

    Records that can't be loaded go to the table ``source_quarantine`` with the reason.
    """
    spark = files.sparkSession
    scratch = f"{place}/_records-{tables.unique_suffix()}"
    judge_records(files).write.parquet(scratch)
    judged = spark.read.parquet(scratch)
    tables.publish(judged.where("reason is not null").select("file_id", "record_no", "reason", "record"), f"{place}/source_quarantine")
    raw, _ = tables.publish(judged.where("reason is null").select("file_id", *RAW_COLUMNS), f"{place}/source_raw")
    tables.remove_own(spark, scratch)
    return raw

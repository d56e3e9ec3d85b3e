"""From raw documents to packed training sequences, in stages that are each written before the next begins.

Every stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept. All but
the last return rows of ``docs`` unchanged, whatever their columns are called, so a stopped run can go on from any
stage's files. A document is known by its id and text together: rows without an id are told apart by their
texts, and of rows equal in both the near-duplicate stage keeps one. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import decontamination, language, near_duplicates, packing, quality
from panelspark.llm.graph import bounded, stored
from panelspark.llm.jobs import tokenizer_file
from panelspark.sources.tables import read_table

#: Below this cosine with every known language a text counts as no language. That is three times the usual cosine
#: of profiles that have nothing in common; only texts of a few words in a known language lie below it.
MIN_LANGUAGE_SCORE = 0.1


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``own`` (the whole row), ``text`` and ``doc_id``, a hash of id and text."""
    return docs.select(F.struct("*").alias("own"), "text", F.xxhash64("doc_id", "text").alias("doc_id"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose key is not among ``keys`` (doc_id), keyed still."""
    return _keyed(docs).join(bounded(keys), "doc_id", "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, texts without letters included."""
    names = [c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    found = language.identify_language(docs.toDF(*names), language.learn_profiles(docs))
    keep = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return found.where(keep).select(*names).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, mostly repetition or probably bad by the rules' votes."""
    measured = stored(quality.measured(_keyed(docs).select("text", F.col("doc_id").alias("key"))).drop("text"), "measured")
    rejected = measured.where(~quality.kept(quality.fit_votes(measured))).select(F.col("key").alias("doc_id")).distinct()
    return _without(docs, stored(rejected, "rejected")).select("own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    groups = near_duplicates.similar_documents(_keyed(docs).select("doc_id", "text"), shingle_words=5, percent=80)
    ids = stored(groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("n")), "groups")
    kept = _without(docs, ids.where("not stays").select("doc_id"))
    repeated = bounded(ids.where("stays and n > 1").select("doc_id"))  # rows that occur twice are one document
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select("own.*").union(once.select("own.*"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, also with other numbers, names or units."""
    leaks = decontamination.contaminated(_keyed(docs).select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, stored(leaks.select("doc_id").distinct(), "leaks")).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 4096 ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; the packed sequences are returned."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs

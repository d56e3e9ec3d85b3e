"""The corpus operators applied to whole tables; each job takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import decontamination, html_text, language, lexical_search, licenses, near_duplicates, packing, quality, suffix_tree, token_shards, vantage_trees
from panelspark.llm.graph import stored
from panelspark.sources.tables import new_work_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: a digest of each document's pieces."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as bit-packed token shards and read back: place, length and digest of each."""
    path = new_work_dir(spark, "token-shards")
    token_shards.write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0, vocabulary=50_257)
    return token_shards.read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near copies each belongs to: Jaccard similarity 0.85 on 4-word shingles."""
    found = near_duplicates.similar_documents(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept, by rules whose reliability is learned from all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = stored(quality.measured(docs).drop("text"), "quality")
    model = quality.fit_votes(measured)
    counts = [f"text_measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("doc_id", *counts, quality.base_failed().alias("base_failed"), quality.kept(model).alias("kept"), model.posterior().alias("p_good"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by a suffix tree learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    tree = suffix_tree.learn(docs.where(learned))
    scores = suffix_tree.score(docs, tree, learned)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(tree.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(read_table(spark, tables_dir, "pages"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of the known wording is there."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding, from all embeddings."""
    return vantage_trees.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)

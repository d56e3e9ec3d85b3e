"""Preparation of text corpora for language-model training: filtering, deduplication, scoring, packing.

Input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic). Operators take DataFrames and
their own parameters; :mod:`panelspark.llm.jobs` applies them to whole tables.
"""

"""Operators that prepare a text corpus for language-model training.

They take a DataFrame of documents with a bigint `doc_id` and a string `text`. Both may contain nulls and
duplicates, and other columns may have any name. Nothing outside this subpackage depends on it.
"""

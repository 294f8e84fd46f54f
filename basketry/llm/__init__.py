"""Preparing text corpora for language-model training: counting, filtering,
deduplicating, scoring, mixing and sharding documents.

Operators take and return DataFrames. A corpus is a table of documents with an
integer ``doc_id`` and a ``text``; other columns are carried or ignored as each
operator says. ``jobs`` runs the operators over a folder of stored tables.
"""

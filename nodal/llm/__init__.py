"""Preparing text for language-model training: personal data, quality, duplicates, leaks, mixing, tokens.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
needed, ``source``) and reads only those columns, so further columns and their
names do not matter. A null text counts as an empty one.
"""

"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with the columns ``doc_id`` (bigint) and ``text``. Nothing else in the library depends on them.
"""

"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this subpackage. Row-wise operators are column functions.
The others take a DataFrame with ``doc_id`` and ``text`` columns.
"""

"""Operators that prepare a text corpus for training language models.

Most take a *documents* DataFrame with ``doc_id`` and ``text`` columns. ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""

"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Operators read only their required columns,
so inputs may have extra columns. Per-document operators are column functions and never
shuffle; the rest shuffle ids, hashes and counts rather than texts.
"""

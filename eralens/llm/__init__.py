"""Operators that prepare a text corpus for training language models.

They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Nothing else in
the library depends on this package.
"""

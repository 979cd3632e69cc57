"""Operators that prepare a text corpus for training language models.

They take documents with a `doc_id` and a `text`. Nothing else in the library depends on this package.
"""

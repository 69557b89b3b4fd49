"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to whole tables.  Nothing outside this package imports it.
"""

"""Operators that prepare text corpora for training language models.

They read only the columns they name (``doc_id``, ``text``, ``source``,
``vec_id``, ``embedding``), so further columns of any name are harmless.  A
null text counts as an empty one.
"""

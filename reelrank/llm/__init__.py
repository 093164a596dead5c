"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. A corresponding job function takes
``(spark, source)`` and applies the operator to the ``documents`` table in the source directory.
"""

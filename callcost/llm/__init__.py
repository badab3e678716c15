"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and a job of ``(spark, tables_dir)``
that applies it to a whole table and returns one row per document, page, vector or conversation.
"""

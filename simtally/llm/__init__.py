"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own interface plus a ``*_query``
function of ``(spark, source_dir)`` that applies it to a whole table.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, where the
operator has a natural table to run on, a query function of
``(spark, source_dir)`` that applies it to the whole table.
"""

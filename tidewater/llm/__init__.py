"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the thin job of
``(spark, data_dir)`` that applies it to a stored table.
"""

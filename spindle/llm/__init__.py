"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with an id and a text column, and a
``*_report`` function of (spark, folder) that applies it to the whole ``documents``
table of a folder. Nothing outside this package imports it.
"""

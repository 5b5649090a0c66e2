"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes DataFrames and returns a
DataFrame, and the query that applies it to a folder's tables.
"""

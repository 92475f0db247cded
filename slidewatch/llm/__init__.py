"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the report that runs it over a whole
table; nothing else in the library depends on this package.
"""

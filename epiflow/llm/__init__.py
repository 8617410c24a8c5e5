"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this package depends on it.
"""

"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``jobs`` applies them to the tables of
a data folder. Nothing outside this package depends on it.
"""

"""Operators that turn a corpus of text documents into training data.

Each module holds one operator as a function of DataFrames; `queries` applies
them to the `documents` and `benchmark` tables of a folder.
"""

"""Preparation of language model training data from raw pages, documents and chat logs.

Each operator is a module that takes and returns DataFrames; ``queries`` applies them to the tables in
a data directory. Nothing else in the library depends on this package.
"""

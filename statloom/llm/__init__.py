"""Operators for preparing text corpora: identification, deduplication,
filtering, mixing, tokenising and search.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""

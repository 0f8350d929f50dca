"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages, conversations
or token blocks, and the query that applies it to the stored tables.
"""

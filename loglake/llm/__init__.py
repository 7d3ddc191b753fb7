"""Operators that turn crawled pages, documents and embeddings into training data.

Nothing outside this package imports it. Each module holds one operator with a general
interface (columns and parameters are arguments) and a function of (spark, data folder)
that applies it to a whole table.
"""

"""Operators for preparing text corpora: deduplication, filtering, tokens, packing and search.

Each module holds one operator as functions over DataFrames. `queries` applies
them to a folder of tables with production parameters.
"""

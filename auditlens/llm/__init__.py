"""Operators for preparing text corpora to train language models on.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables (``documents``, ``pages``, ``conversations``, ``embeddings``).
"""

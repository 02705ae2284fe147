"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames.  ``queries`` applies them to
the tables ``documents``, ``pages``, ``embeddings`` and ``conversations``.
"""

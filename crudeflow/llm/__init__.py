"""Operators that prepare text for language-model training.

Each module holds one operator that works on any DataFrame with an id and a
text column (or pages, or vectors).  ``queries`` applies them, with production
parameters, to the tables ``documents``, ``pages``, ``embeddings`` and
``labels``.
"""

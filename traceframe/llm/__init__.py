"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and column names and returns a DataFrame; the
ready-made jobs over a store's ``documents``, ``embeddings``, ``benchmark``
and ``labels`` tables are in :mod:`traceframe.llm.jobs`.
"""

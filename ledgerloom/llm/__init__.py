"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a thin report that applies it
to the ``documents`` or ``embeddings`` table.  Intermediate tables live in the
cluster's shared checkpoint folder (see :mod:`ledgerloom.llm.scratch`).
"""

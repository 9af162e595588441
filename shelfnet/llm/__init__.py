"""Operators that prepare web-scale text for language-model training.

Every module holds one operator on DataFrames (``documents``, ``pages``,
``embeddings``, ``benchmark``) and a function ``(spark, folder)`` that
applies it to a whole landed table.
"""

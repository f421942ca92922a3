"""Preparation of text, pages and embeddings for training language models, as Spark jobs.

Each module holds one operator that takes a DataFrame and parameters; :mod:`orderlens.llm.jobs` applies
them to the tables of a folder.  Nothing outside this subpackage imports it.
"""

"""Preparing text collections for language-model training.

Each module holds one operator that works on a DataFrame of documents
(``doc_id``, ``text`` and whatever other columns it has); ``queries`` applies
the operators to the tables of a data folder.
"""

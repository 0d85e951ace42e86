"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and any other columns) and the job that applies it to a data folder.
"""

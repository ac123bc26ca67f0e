"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, web pages or
embeddings; ``queries`` applies them to the tables of a folder.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, vectors or web pages;
``jobs`` applies them to a folder of Parquet tables.
"""

"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames of documents, pages or messages;
`queries` applies them to the named tables of a data folder.
"""

"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator with a general interface on DataFrames;
:mod:`larder.llm.jobs` applies them to the tables of a folder.
"""

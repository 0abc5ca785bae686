"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.
"""

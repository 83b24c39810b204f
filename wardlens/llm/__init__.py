"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables. Nothing outside this subpackage imports it.
"""

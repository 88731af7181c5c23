"""Operators that prepare text, pages, chats and vectors for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""

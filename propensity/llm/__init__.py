"""Operators that prepare text, chats and vectors for training language models.

Nothing outside this package imports it.  Every operator takes DataFrames and
returns a DataFrame; ``jobs.py`` applies them to the tables of a folder.
"""

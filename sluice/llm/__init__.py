"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames with at least the columns ``doc_id`` and ``text`` (other columns are ignored or
passed through as its docstring says) and works on whole texts. ``jobs`` holds the jobs over a folder of tables.
Texts that are null count as empty, and rows that repeat a ``doc_id`` are separate documents unless said otherwise.
"""

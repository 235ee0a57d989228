"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame with ``doc_id`` and ``text``. Per-document operators append their result
columns, replacing any with the same name, and never shuffle the text. Cross-document operators return
one row per input row, containing the id and the result, and ignore all other columns.
"""

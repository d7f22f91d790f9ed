"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators
return only ``doc_id`` and their own result columns. Operators that filter or rewrite documents
return exactly the input columns, regardless of their names.
"""

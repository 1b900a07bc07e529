"""Operators that turn web pages and documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator adds columns or filters rows.
An output column overwrites any input column of the same name; all other columns pass through
unchanged. Nothing else in the library depends on this subpackage.
"""

"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as empty. Reporting operators
ignore all other columns, and filtering operators pass them through regardless of their names.
"""

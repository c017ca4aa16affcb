"""Operators that turn a text corpus into training data for language models.

*Documents* are any DataFrame with ``doc_id`` (bigint) and ``text`` columns. Other columns, regardless of name,
are ignored by reports and passed through unchanged by filters. Null text is treated as an empty string.
"""

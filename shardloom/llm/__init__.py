"""Operators that turn a web corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, treats
null text as empty, decodes invalid UTF-8 as U+FFFD, returns no rows for empty input, and passes
other columns through. An input column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""

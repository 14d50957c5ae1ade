"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Reporting operators read only those two columns, which
avoids column name collisions; operators that filter or rewrite documents pass all other columns through. Null text is
treated as empty, and empty input produces empty output. ``jobs`` applies the operators to stored tables. Nothing else
in the library depends on this package.
"""

"""Operators that turn a raw text corpus into training data for language models.

The rest of the library doesn't depend on this package. Documents are rows with ``doc_id`` and ``text``
columns; some operators also need ``source``. A *word* is a run of characters other than ASCII whitespace.
"""

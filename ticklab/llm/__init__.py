"""Operators that prepare a text corpus for training: filter, deduplicate, mix and tokenize it.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
preserves all input rows (including duplicates) and columns, and appends its results as new columns,
replacing any input column of the same name. Null text is treated as empty, and empty input produces
an empty result. A *word* is a run of characters other than ASCII whitespace.

Nothing else in the library imports this package.
"""

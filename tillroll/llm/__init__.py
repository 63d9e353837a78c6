"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, all operators handle edge cases in the same way:

- Null text is treated as an empty string. A null language or source forms its own group.
- Rows with a null ``doc_id`` are ignored, since no result could reference them.
- Rows are deduplicated by ``doc_id``. If duplicates differ, the text that sorts first is kept.
- Columns that an operator does not document are never read, regardless of their names.
- Text is never truncated. An empty input table produces an empty result.
"""

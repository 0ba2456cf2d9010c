"""Operators that preprocess a text corpus for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows these conventions:

- Reports return one row per input row, even for duplicate rows or a null or non-unique ``doc_id``.
  They contain only ``doc_id`` and the operator's output columns, so other input columns cannot collide.
- Filters, such as ``drop_near_duplicates``, preserve all input columns regardless of their names.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and reads the full text.
Unless an operator's docstring says otherwise, edge cases are handled as follows:

- A null text is treated as empty, and a null ``doc_id`` is treated like any other ID.
- A *document* is an (ID, text) pair. Rows that match on both are *duplicate rows*. Rows with the
  same ID but different text are different documents.
- Other columns are never read, regardless of their names. The ``drop_*`` functions pass them through.
- Texts are never truncated. Each is processed by one task, which needs a multiple of its size in memory.
- Empty input returns an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

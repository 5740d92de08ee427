"""Operators that prepare text for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow
these conventions unless their docstring says otherwise:

- Null text is treated as an empty string, and null ids sort last.
- Rows with the same id and text are duplicates of one document; rows with the same id but
  different text are distinct documents.
- Extra columns pass through. An output column overwrites an input column of the same name.
- Empty input produces empty output, and text is never truncated, regardless of length.

Nothing else in the library depends on this package.
"""

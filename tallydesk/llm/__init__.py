"""Prepare a text corpus for language-model training: filtering, deduplication, tokenization and packaging.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless its
docstring says otherwise:

- It returns one row per input row, and no rows for an empty input.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with the same id and text are one document, and all get the same result. Rows that share only
  the id are different documents.
- Null ids are preserved, and sort last wherever order matters.
- Other columns are never read or overwritten, so they may have any name.
"""

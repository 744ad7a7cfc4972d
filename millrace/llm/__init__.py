"""Operators that prepare text corpora for training language models.

Documents are rows with an integer id and a text column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- A document is identified by the composite key (id, text). Rows with the same key are the same
  document and get the same result. Rows with a null or duplicate id but different text are
  distinct documents. Null ids sort last.
- Other columns may have any name. Reports omit them, and filters pass them through unchanged.

Nothing else in the library imports this package.
"""

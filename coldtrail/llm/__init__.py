"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and input column names, and follows the same conventions for edge cases:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
- A word is a sequence of characters delimited by ASCII whitespace.
- Annotating operators return every input row with one added struct column. An existing column with that
  name is replaced; all other columns pass through unchanged, regardless of their names.
- Rows with the same id and text are treated as one document and get the same result. Null ids sort last.
- An empty input produces an empty result, and fitting on an empty input produces a neutral model.
"""

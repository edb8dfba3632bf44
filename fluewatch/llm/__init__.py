"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

The following conventions apply unless a docstring says otherwise.

- Documents are rows with an integer `doc_id` and a `text`. Null text is treated as an empty string.
- Each row is a separate document, even if its ID is null or duplicated.
- Operators that evaluate documents return their input with result columns added. Other columns pass
  through regardless of name, except that a column with the same name as a result column is overwritten.
- Texts are always processed in full, and empty input produces an empty result.
"""

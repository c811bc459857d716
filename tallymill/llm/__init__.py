"""Operators that turn a raw text corpus into training data for language models.

Documents have the columns ``doc_id`` and ``text``; web pages have ``url`` and ``html``. Unless an operator
documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result.
- Operators that return the input columns pass extra columns through. An output column overwrites an input
  column of the same name.
- Results do not depend on the row order or partitioning of the input.
"""

"""Operators that turn a text corpus into training data for language models.

They share these conventions:

- A *word* is a run of characters other than ASCII whitespace (space, and tab through carriage return).
- Null text is treated as an empty string. Texts are never truncated.
- Operators read only the columns they name, so other columns do not affect them. Columns they
  add to their input replace any existing columns of the same name.
- Empty input produces an empty result with the usual schema.
- All randomness comes from hashing the data, so task retries are deterministic.
"""

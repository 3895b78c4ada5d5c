"""Corpus preprocessing for language model training: filtering, deduplication, scanning, mixing and encoding.

Document operators take a DataFrame with an integer `doc_id` and a `text` column, and return it with added columns.
Unless documented otherwise:

- Each input row produces one output row, with no ordering guarantee. Empty input produces empty output.
- Null text is treated as an empty string. Texts are never truncated.
- `doc_id` may be null or duplicated. Rows are keyed by ID and text; rows with the same key get the same result.
- Other columns pass through without being read. On a name collision, the added column overwrites the existing one.
"""

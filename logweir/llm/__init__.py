"""Training data preparation for language models: filtering, deduplication, mixing, packing and search.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not use are ignored or passed through unchanged, regardless of their names.
- Operators that compare documents identify them by `doc_id`, as described in `frames.deduplicate_by_id`: rows with
  a null id are dropped, and rows with the same id count as one document. Operators that encode or score rows do
  not deduplicate, so a document repeated by source mixing is packed and written twice.
"""

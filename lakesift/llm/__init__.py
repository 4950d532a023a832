"""Prepare a corpus of documents for training language models: filter, deduplicate, protect, tokenize and pack.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows with a null or duplicate id are processed normally and keep that id in the output.
- Other columns are ignored. Operators that pass them through overwrite any that share a name with an output column.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

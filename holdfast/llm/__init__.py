"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They
read only their documented columns, so additional columns may have any name. Null text is treated
as empty, text is never truncated, and empty input produces empty output. Each operator's docstring
describes how it handles null and duplicate ids.

Nothing else in the library imports this package.
"""

"""Operators that turn a table of documents into training data for language models.

A document is a row with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
operators preserve all input rows (including duplicates) and columns, and add their result columns,
overwriting any input column of the same name. Null text is treated as an empty string, and empty
input produces empty output.
"""

from rollbook.session import pickle_module_by_value

pickle_module_by_value(__name__)

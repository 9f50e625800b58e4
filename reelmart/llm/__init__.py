"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, and empty input produces empty output. Operators that add columns overwrite input columns of the same name and
pass the others through; all other operators ignore extra columns. Nothing else in the library depends on this package.
"""

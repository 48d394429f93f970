"""Corpus preparation for language-model training: filtering, deduplication, scoring and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, null or duplicate ``doc_id`` values are allowed, each input row produces one
output row, and empty input produces empty output. Operators that add columns preserve the existing ones, overwriting
any with the same name as a new column.
"""

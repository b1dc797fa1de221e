"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, every row is processed in full regardless of length or duplication, empty input
produces empty output, and other columns pass through unless replaced by an output column of the same name.

Nothing else in the library depends on this package.
"""

"""Text corpus preparation for model training: filtering, deduplication, search, archives, tokenization and packing.

Operators take and return DataFrames. A document table has an integer ``doc_id`` column and a ``text`` column.
Other columns may have any name and are passed through, unless an operator overwrites them with an output
column of the same name. Empty input produces an empty result with the usual output schema.
"""

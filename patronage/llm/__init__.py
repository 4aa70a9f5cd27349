"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Mixing also reads
``source``, and language profiles are trained on ``lang``. All operators follow these conventions:

* All columns are nullable, and ids need not be unique. Each row is treated as a separate document.
* Each text is processed in full. Task memory scales with the longest text, not with the partition size.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect scores or filtering decisions. Operators that return documents pass them through,
  but overwrite any input column that has the same name as an output column.
"""

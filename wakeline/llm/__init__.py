"""Text corpus preparation for language model training: filtering, deduplication and token files.

Every operator takes a DataFrame of documents with at least ``doc_id`` (long) and ``text``. Unless
its docstring says otherwise, these rules apply:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Each input row is a separate document and produces its own output row, even if its ``doc_id`` is
  null or duplicated, or the entire row is.
* Extra columns may have any names and values. Reports ignore them, and filters pass them through.
* Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""

"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows the same rules:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is preserved, and ranks last when one document has to be chosen.
* Duplicate input rows each get their own result.
* Empty input produces an empty result with the usual schema.
* Other columns are ignored, regardless of name. Functions that return documents pass them through unchanged.
"""

"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* *Documents* are a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are ignored,
  regardless of their names.
* Null text is treated as an empty string, and text is never truncated.
* Every row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
* Empty input produces an empty result.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""

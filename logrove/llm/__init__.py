"""Operators that turn raw text into training data for language models.

The rest of the library does not depend on this package. Its operators share these conventions:

* Documents have a ``text`` column and, where they need an identifier, an integer ``doc_id``.
* Other columns may have any name. An operator that adds a column overwrites any column of the same name.
* Empty input produces empty output with the usual schema. Texts are never truncated.
* Intermediate results are written to the session's shared directory, so jobs can recover from executor loss.
"""

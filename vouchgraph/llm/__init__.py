"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these conventions:

* Texts are never truncated. A null text is treated as an empty string.
* A word is a run of characters other than ASCII whitespace.
* When selecting the smallest id, null ids sort last, and ties between different texts with the
  same id are broken by a hash of the text.
* Rows with the same id and text count as one document, and each gets that document's result.
* Other columns pass through unchanged, unless overwritten by a result column of the same name.
* Empty input produces an empty result with the usual schema.
* Results are deterministic and independent of partitioning, so task retries produce the same rows.
"""

"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* A corpus has ``doc_id`` and ``text`` columns. Other columns are ignored regardless of name, or
  passed through unchanged when an operator returns documents.
* Null text is treated as empty, and text of any length is processed without truncation.
* A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
* Results have one row per input row, including rows with null IDs and duplicate rows. Empty input
  produces an empty result with the usual schema.
"""

"""Operators that prepare text corpora for training language models.

Documents have an integer `doc_id` and a `text`, and some operators also read `lang` and `source`.
Each operator selects only the columns it needs, so extra columns never collide with its internal
ones. Empty input yields an empty result. Nothing else in the library imports this package.
"""

"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and search.

Operators take a DataFrame with ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in
paysift depends on this package.
"""

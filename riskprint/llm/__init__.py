"""Text corpus preparation for language model training: scoring, filtering, deduplication and packing.

Operators take DataFrames with an integer ``doc_id`` and a string ``text`` column, and read no other
columns unless documented. A null text is treated as empty. Nothing outside this subpackage
depends on it.
"""

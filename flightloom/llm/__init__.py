"""Text preprocessing for language model training: filtering, near-duplicate removal, tokenization and packing.

Nothing else in the library imports this subpackage. Operators select only the columns they need,
so extra input columns never cause name collisions. Null text is always treated as an empty string.
"""

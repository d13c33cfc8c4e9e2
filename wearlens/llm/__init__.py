"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenization.

The rest of wearlens does not depend on this package. ``queries`` applies each operator to a whole table.
"""

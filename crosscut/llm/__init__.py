"""Training data preparation for language models: filtering, deduplication, tokenization, packing and archiving.

Nothing else in the library depends on this subpackage.
"""

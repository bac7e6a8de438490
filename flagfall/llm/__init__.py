"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Nothing else in the library depends on this package.
"""

"""Text corpus preparation for LLM training: cleaning, deduplication, filtering, mixing and sharding.

Nothing else in the library depends on this package. See README.md in this directory.
"""

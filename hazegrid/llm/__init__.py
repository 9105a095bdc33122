"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, mix and shard.

Nothing else in the library depends on this package. See its README for the operators and their shared conventions.
"""

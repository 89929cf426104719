"""Prepare text for language-model training: filter, deduplicate, mix, format and pack it.

Nothing else in Foldwise depends on this package.
"""

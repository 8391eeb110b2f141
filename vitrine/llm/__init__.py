"""Corpus preparation for language-model training: tokenizing and packing, quality rules,
scoring, licence recognition, near-duplicate groups, personal data and vector search.

Nothing else in the library imports this package.
"""

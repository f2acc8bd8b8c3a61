"""Text preprocessing for language model training: extraction, filtering, scoring, deduplication and data mixing.

Nothing else in the library depends on this package.
"""

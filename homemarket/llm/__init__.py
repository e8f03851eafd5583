"""Text corpus preprocessing for language-model training: scoring, filtering, deduplication and tokenization.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` and ignore its other columns.
Nothing else in the library depends on this package.
"""

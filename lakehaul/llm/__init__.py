"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with a ``text`` column and, where documented, a ``doc_id``.
Tasks process blocks of whole texts, so memory usage scales with the longest text, not the corpus size.
Nothing else in the library depends on this package.
"""

"""Preparing text for language-model training: duplicates, leaks, personal data, quality, licences,
page text, token files, packing and vector search. Nothing else in the library imports this."""

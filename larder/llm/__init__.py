"""Corpus preparation for language-model training: operators on documents, pages and vectors."""

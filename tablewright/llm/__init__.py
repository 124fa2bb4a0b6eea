"""Corpus preparation for language-model training: filter, deduplicate, mix, pack and store.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`; some
also use `lang` or `source`. Each module ends with a job that reads the `documents` table from a
directory and applies the operator with its production settings.
"""

"""Preparing text corpora for language-model training: filters, deduplication and tokenisation.

Every operator takes a DataFrame of documents and returns one; ``queries``
holds the ready-made jobs over a folder of Parquet tables.
"""

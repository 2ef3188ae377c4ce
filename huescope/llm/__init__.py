"""Corpus preparation for language-model training: filtering, de-duplication, mixing and sharding.

Each module holds one operator (functions from DataFrame to DataFrame) and the
job that applies it to a folder's ``documents`` table.
"""

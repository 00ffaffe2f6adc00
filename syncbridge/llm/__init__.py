"""Preparing text for language-model training: filtering, deduplication,
redaction, mixing, search and tokenisation of document tables.

Every operator takes a DataFrame of documents (an id column and a text column,
any other columns are ignored) and returns a DataFrame. ``jobs`` holds one
function per job over a folder of tables.
"""

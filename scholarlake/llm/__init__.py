"""Preparing a text corpus for training: duplicates, filters, language, packing.

Every module holds one operator over a table of documents (or pages) and,
below it, the job that applies the operator to a whole table.
"""

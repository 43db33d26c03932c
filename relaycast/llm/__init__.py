"""Operators for preparing text corpora: cleaning, deduplicating, mixing and tokenising documents.

Every operator takes a DataFrame with a text column and works on all its rows and on
whole texts. ``jobs`` holds the ready-to-run jobs over a folder of tables.
"""

"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  ``jobs`` holds the entry points that read
a folder of tables.
"""

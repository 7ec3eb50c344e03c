"""Preparation of large text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` has ready-to-run
functions of a session and a folder of tables. Nothing else in the library
imports this package.
"""

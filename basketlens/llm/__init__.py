"""Operators for preparing text corpora: language identification,
fingerprints, duplicate search, toxicity, mixing, personal data, packing and
page rendering.

Every operator takes and returns DataFrames.  ``jobs`` holds the ready-made
jobs that apply them to a folder of Parquet tables.  Executors must be able
to import this package (install it there, or ship it with ``--py-files``).
"""

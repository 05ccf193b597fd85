"""Preparing text corpora for language-model training: filters, deduplication, tokens.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters. :mod:`lakewatch.llm.jobs` applies them to a folder of tables.
"""

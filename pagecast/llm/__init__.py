"""Operators for preparing training text: language, duplicates, tokens, mixes.

Each module holds one operator that takes DataFrames and column names.
:mod:`pagecast.llm.queries` applies them to the corpus tables.
"""

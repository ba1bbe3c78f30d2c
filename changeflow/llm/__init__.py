"""Operators for preparing language-model training data.

Each module holds one operator on Spark DataFrames and the ready job that runs it
over the corpus tables.  Nothing outside this package imports it.
"""

"""Operators for preparing large text corpora for language-model training.

Each module holds one operator: a DataFrame-in, DataFrame-out function with its
own parameters, and beside it a job that reads the corpus tables from a folder
and reports one row per document, vector or page.
"""

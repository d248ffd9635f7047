"""Operators that turn crawled text into language-model training data.

Each module holds one operator with a general interface (DataFrame or Column in, DataFrame or
Column out) and the job that applies it to the ``documents`` or ``pages`` table.
"""

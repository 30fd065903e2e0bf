"""Operators and jobs for preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or pages). Operators
take any DataFrame with the named columns, carry its other columns along, and
replace a column that has the name of one of their results.
"""

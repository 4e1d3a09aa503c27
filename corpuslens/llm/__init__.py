"""Operators for preparing training data for language models.

Each module holds one operator: it takes DataFrames and parameters, and ends
with a query function of (spark, folder) that applies the operator to a whole
table. Nothing else in the library imports this subpackage.
"""

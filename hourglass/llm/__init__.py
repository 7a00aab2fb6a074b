"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.  Nothing else in the library imports this package.

Rules that hold for all of them: a null text counts as an empty one, rows are
never dropped or sampled unless the operator is a filter, and where an input
column already bears the name of a result column, the result replaces it.
"""

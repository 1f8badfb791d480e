"""Operators that turn raw web text into training data for language models.

Each module holds one operator over DataFrames and, at its end, the job that
runs it over a folder of tables. Nothing outside this package imports it.
Modules whose functions run inside Python tasks need the package on the
executors (``spark-submit --py-files``).
"""

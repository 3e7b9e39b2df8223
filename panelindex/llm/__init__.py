"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with a general interface, and the job that applies it to a folder of
tables. Nothing outside this package imports it.
"""

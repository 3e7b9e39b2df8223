"""panelindex: composite stress indices over daily panels of many places, as Spark jobs.

Operators are functions of DataFrames that return DataFrames; scalar rules are Column functions.
Jobs in `panelindex.plans` read a folder of Parquet tables and return the result of one query.
"""

__version__ = "0.1.0"

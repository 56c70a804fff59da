"""Ready-to-run jobs over a folder of stored tables, with their default parameters.

Each job takes ``(spark, folder)`` -- the folder holding ``<table>.parquet``
files -- plus keyword parameters, and returns a DataFrame. The ``*_SQL``
constants next to them state the same results in plain SQL over those tables
(registered as views under their names); the tests run them in DuckDB.
"""

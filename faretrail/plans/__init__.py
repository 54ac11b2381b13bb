"""Predefined queries over a dataset directory, each called as ``query(spark, data_dir)``.

Where a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query with its reference.
"""

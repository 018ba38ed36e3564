"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a whole job write its outputs to scratch space; call the job in ``plans`` or
``streaming`` to keep them. Each module has a companion ``<module>_sql.py`` with equivalent DuckDB
SQL, which the tests use as the reference implementation.
"""

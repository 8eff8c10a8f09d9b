"""Named queries: predefined pipelines that run the library on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
warehouse in the cluster's shared storage. Each module has a ``<module>_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""

"""Named queries: each reads a folder of stored tables and returns a DataFrame.

Every query function takes ``(spark, tables_dir, **parameters)``; parameters
have the defaults described in each docstring. Where a query's result can be
stated in SQL, the module holds that SQL as a constant next to the function,
written for DuckDB over the same tables, as an independent check.
"""

"""Named queries over a folder of tables. Each takes ``(spark, tables_dir)`` and
returns a DataFrame; many have reference SQL beside them (``<NAME>_SQL``) that
states the same result for DuckDB over the same tables."""

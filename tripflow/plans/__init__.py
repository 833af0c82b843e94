"""The jobs, each a function ``(spark, folder) -> DataFrame`` over a folder of
Parquet tables, with DuckDB statements of their results where SQL states them."""

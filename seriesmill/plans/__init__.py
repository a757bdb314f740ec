"""Named queries over the warehouse tables under one root folder.

Each public function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame.  Where a query's result can be stated in plain
SQL, the module keeps that statement beside it as a ``*_SQL`` constant; the test
suite runs it with DuckDB over the same Parquet files and compares.
"""

"""Reading and writing tables: Parquet facts, delimited report files, input checks."""

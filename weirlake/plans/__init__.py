"""Job definitions.

Each job is a function over DataFrames, logs and stores. A companion `(spark, data_dir)` entry point
runs it on a directory of exported tables and returns the result. The entry point writes only to scratch
space unless it accepts and is passed an `output`. A `.sql` file of the same name provides an
independent DuckDB reference query for the result.
"""

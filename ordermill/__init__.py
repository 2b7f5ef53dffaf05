"""Order-line warehouse analytics on Spark.

The package cleans landed order files, appends them to a warehouse table,
keeps a daily sales fact up to date with a late-data look-back, keeps a
type-2 customer history, and gates the results with data-quality checks.
Every operator is a DataFrame -> DataFrame function; jobs in
``ordermill.plans`` compose them and handle reads and writes.
"""

"""The warehouse jobs: dimension, fact and summary tables.

Each module offers DataFrame-level builders (raw feed DataFrames in, table out) and, under the
output table's name, a job function ``name(spark, root)`` that reads the landed feeds under
``root`` and returns the table.
"""

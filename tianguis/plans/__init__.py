"""Analysis pipelines, one package per subject area.

In each package, ``jobs`` holds the entry points that take a SparkSession and a data directory. The
other modules hold DataFrame transformations, and ``sql/`` has the equivalent queries in plain SQL.
"""

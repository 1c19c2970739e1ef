"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by the named queries that apply them to the
tables in a data directory. A named query takes ``(spark, data_dir)``.
"""

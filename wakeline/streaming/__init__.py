"""Structured Streaming services.

Each module defines a service that can consume a live feed, followed by the named queries that
replay an archived table through it. Named queries take ``(spark, data_dir)``.
"""

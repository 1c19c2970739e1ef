"""PySpark pipelines that turn polled aircraft states into alerts, tables and reports."""

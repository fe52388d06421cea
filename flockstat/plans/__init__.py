"""End-to-end queries.

Each query is a function over line tables (``DataFrame -> DataFrame``) plus a
``run_<query>(spark, root)`` wrapper that reads the Parquet tables stored
under the folder ``root`` and runs it.
"""

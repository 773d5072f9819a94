"""Whole jobs: compositions of sources, operators and sinks.

Functions named after a job take ``(spark, tables_dir)`` - a folder holding the
landed tables - and return the job's result as a DataFrame.
"""

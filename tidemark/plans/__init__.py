"""Batch jobs over a folder of tables.

Every job takes the Spark session and the tables folder (holding
``log_records.parquet`` and the other tables) plus keyword parameters with the
documented defaults, and returns a lazy DataFrame.
"""

"""End-to-end jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; jobs that write tables put them
under the session's shared folder (see :mod:`fieldseal.session`).
"""

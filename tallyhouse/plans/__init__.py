"""Predefined jobs. Each takes a SparkSession and a source, and returns a DataFrame.

Where a job's result can be specified exactly, a ``.sql`` file with the same name defines it; see
``specification``.
"""

"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its main result. Jobs that write tables
also accept an `output` directory, which defaults to a new scratch directory.
"""

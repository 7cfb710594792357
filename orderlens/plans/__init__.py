"""Predefined queries that take a SparkSession and a raw data directory and return a DataFrame.

Each query computes only the models and columns it needs. Queries that write tables accept an
optional ``target`` directory, defaulting to scratch space that is removed on application exit.
"""

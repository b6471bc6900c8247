"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames and a job of the form
``job(spark, data_dir) -> DataFrame`` that applies it to a folder of tables.
"""

"""Operators that prepare text for training language models.

Each module holds one operator with its own parameters and a job
``(spark, location) -> DataFrame`` that applies it to a stored table.
Nothing outside this folder imports it.
"""

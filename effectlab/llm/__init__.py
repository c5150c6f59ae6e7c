"""Operators for preparing language-model training text at scale.

Each module holds one operator with a general interface and a job of the
form ``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator. All of them take and return DataFrames, carry no state
between runs, and keep what they write in the folder named by ``spark.checkpoint.dir``.
"""

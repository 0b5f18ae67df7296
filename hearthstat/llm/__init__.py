"""Operators that prepare text for training language models: each takes and returns DataFrames.

Every module holds one operator (a function of DataFrames with its parameters)
and a job of ``(spark, data_dir)`` that applies it to a landed table. Inputs
need only the columns an operator names; other columns are never read, so
their names cannot clash.
"""

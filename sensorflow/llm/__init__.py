"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns DataFrames; the functions that take
``(spark, tables_dir)`` apply one operator to a whole landed table.
"""

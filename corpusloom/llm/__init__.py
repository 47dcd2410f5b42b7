"""Operators for preparing language-model training data.

Nothing else in the library imports this package. Every operator takes and
returns DataFrames; the functions taking ``(spark, folder)`` apply one
operator to a whole table of a data folder.
"""

"""Predefined queries over a landing folder. Every query takes ``(spark, folder)`` and returns a DataFrame.

A query that saves tables writes them to a new folder under ``spark.checkpoint.dir`` and builds its result from them. To
set the output folder or other parameters, call the underlying job or operator directly.
"""

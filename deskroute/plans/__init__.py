"""Batch jobs over an input folder.

Every job takes ``(spark, input_dir)`` and returns its result. Jobs that write output also take
``output_dir``; if it is omitted, they write to a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the exact results of the corresponding job
module. The tests compare the two.
"""

"""Structured Streaming jobs that can be stopped and restarted without losing or duplicating rows.

Each ``*_job`` function builds a ``StreamJob``, which can run continuously. The entry points that take
``(spark, input_dir)`` run a job to completion and return its stored output. They process the files in ``inbox``
if given, and otherwise backfill from the input table in several micro-batches.
"""

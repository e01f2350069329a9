"""Batch jobs.

A job is a function of `(spark, input_dir, ...)` that reads feeds, may write under `output_dir`, and returns
its result. The transformations are plain DataFrame-to-DataFrame functions in the same module.
"""

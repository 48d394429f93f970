"""Structured Streaming jobs.

Each job takes ``(spark, landing_dir, out_dir)``, processes the files that have landed since its last
run and returns its output table. Tables and checkpoints are stored under ``out_dir``, so calling a job
again with the same directories resumes it.
"""

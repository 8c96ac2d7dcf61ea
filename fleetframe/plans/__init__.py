"""Batch jobs.

Each job is a function of ``(spark, data_dir)`` that reads its inputs and returns its result. Jobs
that write tables or reports also take ``output_dir``, the warehouse directory, which defaults to a new
scratch directory. The transformation logic is in the DataFrame function defined before each job,
which accepts rows from any source and takes the job's thresholds as parameters.
"""

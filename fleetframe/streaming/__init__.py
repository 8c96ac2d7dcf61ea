"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output_dir, settings)`` and returns its output table. By default
it processes all available records and stops; if ``commit_interval`` is set, it keeps running and
processes new records as they arrive. Rerunning with the same ``output_dir`` resumes from the
checkpoint. The ``start_*`` functions apply the same logic to any streaming DataFrame.
"""

"""End-to-end jobs built from sources, operators and sinks.

Each module has library functions that take DataFrames (or a table folder) and
parameters, plus thin entry points of ``(spark, base_dir)`` that read the stored
tables under ``base_dir`` and run a job with its standard parameters.
"""

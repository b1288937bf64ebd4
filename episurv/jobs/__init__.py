"""Job entry points, which take ``(spark, input_dir, ...)`` and return a DataFrame. ``exports`` jobs take an input file.

Jobs with an ``output_dir`` parameter also publish tables or reports to that directory, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

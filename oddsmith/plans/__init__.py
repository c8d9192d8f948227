"""Jobs and reports composed from sources and operators.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a DataFrame. Queries
that persist results also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

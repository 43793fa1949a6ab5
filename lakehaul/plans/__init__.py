"""Built-in jobs over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write tables use ``out_dir``, which must not already exist, or a new directory under
``spark.checkpoint.dir``. If a job can be expressed in SQL, a DuckDB reference query named after the
job is defined next to it. The query serves as the job's specification, and the tests compare the two.
"""

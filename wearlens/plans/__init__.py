"""Batch jobs over the input tables.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output take
an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
If a job's result can be expressed in SQL, an adjacent ``.sql`` file of the same name serves as its specification.
"""

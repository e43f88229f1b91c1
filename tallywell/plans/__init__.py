"""Prebuilt analyses of the raw tables, with one module per business domain.

Each public function takes a SparkSession and the input data directory and returns a DataFrame.
Functions with an ``output_dir`` parameter are jobs: they also write their output tables there, by
default to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` that computes the same results in plain DuckDB SQL,
written for readability rather than scale. The tests validate the Spark code against this reference.
"""

"""Batch jobs, one module per subject area.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also
write files take an `output_dir`. The files in `sql/<module>` are DuckDB SQL reference
implementations of a module's jobs, which the tests compare results against.
"""

"""Batch jobs. Each job takes a SparkSession and a source, and returns a DataFrame.

The source is the path of an input folder, or a mapping of table names to DataFrames.

Jobs that write tables take `output_dir`. Rerunning with the same folder resumes from the tables
stored there; if it is omitted, the job uses a new folder under `spark.checkpoint.dir`.
"""

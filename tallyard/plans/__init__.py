"""End-to-end batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write also take ``out_dir`` and publish all their outputs there in one step. If
``out_dir`` is omitted, outputs go to a scratch directory, making the job a dry run.
"""

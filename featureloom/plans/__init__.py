"""Prebuilt jobs and reports.

Most take a SparkSession and `sf_dir`, the warehouse table directory, and return a DataFrame. Any
data they persist is written to new paths in the cluster's shared directory. File-to-file jobs take
their paths as arguments and are also available from the command line.
"""

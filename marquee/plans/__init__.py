"""End-to-end jobs. Each takes (spark, data_dir), reads the tables stored there
as ``<name>.parquet``, does its work on Spark and returns the result DataFrame;
jobs that publish a table write it below the shared checkpoint folder first and
return what they wrote."""

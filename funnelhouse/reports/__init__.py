"""Reports built on the staging models. Each takes a SparkSession and a source directory."""

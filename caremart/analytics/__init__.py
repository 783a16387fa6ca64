"""Clinical and operational analytics. Public queries take a SparkSession and a source directory."""

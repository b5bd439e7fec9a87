"""Jobs: each takes a SparkSession and input folder and returns a DataFrame."""
